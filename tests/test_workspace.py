"""Where jobs write, and small path helpers."""

import os

from tessera.sources.tables import quote_ident
from tessera.workspace import is_directory, quote_path, run_dir, unique_table_name, work_root


def test_jobs_write_below_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert unique_table_name("t") != unique_table_name("t")


def test_quoting():
    assert quote_path("/a/it's") == "'/a/it\\'s'"
    assert quote_ident("db.t`x") == "`db`.`t``x`"


def test_is_directory(spark, sf001):
    assert is_directory(spark, sf001)
    assert not is_directory(spark, os.path.join(sf001, "device_cells.parquet")) or \
        os.path.isdir(os.path.join(sf001, "device_cells.parquet"))
    assert not is_directory(spark, os.path.join(sf001, "no_such_table.parquet"))
