"""Results do not depend on how the input is partitioned, including when one
key holds a third of all rows."""

import random

import pytest

from tessera.operators import cells as cellops
from tessera.operators.kv import kv_set
from tessera.operators.report import build_lines, join_lines
from tessera.sources.cellstore import CELL_SCHEMA


def skewed_cells(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = b"phone#1" if i % 3 == 0 else b"phone#%d" % rnd.randrange(2, 200)
        q = rnd.choice([b"os_build", b"os_name", b"battery_pct"])
        rows.append((key, "stats_summary", q, rnd.randrange(50), rnd.randrange(5), b"v%d" % rnd.randrange(4)))
    rows += rows[:50]  # exact replays
    for k in range(2, 200):  # every key has the report column
        rows.append((b"phone#%d" % k, "stats_summary", b"os_build", 0, 0, b"base"))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def as_set(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("op", [
    lambda df: cellops.newest_cells(df),
    lambda df: cellops.newest_versions(df, 2),
    lambda df: cellops.late_versions(df, buckets=16),
    lambda df: cellops.cells_as_of(df, 25),
    lambda df: cellops.pivot_latest_values(df, {"b": ("stats_summary", "os_build"), "n": ("stats_summary", "os_name")}),
    lambda df: join_lines(build_lines(df, ["phone#"], "stats_summary", "os_build")),
], ids=["newest", "top2", "late", "as_of", "pivot", "report"])
def test_same_result_for_any_partitioning(spark, op):
    base = skewed_cells(spark)
    one = as_set(op(base.coalesce(1)))
    many = as_set(op(base.repartition(7)))
    by_key = as_set(op(base.repartition(5, "row_key")))
    assert one == many == by_key


def test_store_same_for_any_partitioning(spark):
    rows = [("config:global" if i % 3 == 0 else "k%d" % (i % 17), "v%d" % i, i) for i in range(900)]
    df = spark.createDataFrame(rows, "key string, value string, seq long")
    assert as_set(kv_set(df.coalesce(1))) == as_set(kv_set(df.repartition(9))) == as_set(
        kv_set(df.repartition(3, "key")))
