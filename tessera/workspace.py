"""Where jobs keep the tables, checkpoints and quarantines they write.

Everything a job writes lives below the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster must be a shared file system every executor can reach. Only a
``local[...]`` session without one gets a private temporary folder, so tests
and single-machine runs work out of the box; a cluster session without a
checkpoint folder is an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that holds this session's job outputs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = sc.getCheckpointDir()
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name``.

    The folder itself is not created; writers create it on first write.
    """
    return os.path.join(work_root(spark), "tessera", f"{name}-{uuid.uuid4().hex[:12]}")


def unique_table_name(name: str) -> str:
    """A catalog table name that no other run uses."""
    return f"tessera_{name}_{uuid.uuid4().hex[:12]}"


def quote_path(path: str) -> str:
    """Quote a folder path as a SQL string literal."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system
    (HDFS, object store or local), not of the driver's disk."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. For folders that the same run wrote."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet input table ``name`` from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
