"""Typed rows as text bytes, and rules given as literal rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import device, records


def test_text_bytes_are_those_of_python(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "export_rows.parquet")).filter("row_key is not null")
    columns = ["row_key", "field2", "field3", "tier"]
    want = Counter(tuple(str(v).encode() for v in r) for r in rows.select(*columns).collect())
    found = records.typed_rows_text_bytes(spark, sf001)
    assert found.columns == rows.columns
    assert Counter(tuple(map(bytes, r)) for r in found.select(*columns).collect()) == want
    times = found.select(F.try_to_timestamp(F.col("updated_at").cast("string")).alias("t"))
    assert Counter(times.collect()) == Counter(rows.select("updated_at").collect())


def test_no_range_gives_no_rows(spark, sf001):
    assert device.range_violations(device.device_cells(spark, sf001), []).count() == 0


def test_ranges_are_sent_to_the_cells(spark, sf001):
    """Joined the other way round, all versions of a column would meet in one task."""
    found = device.range_violations(device.device_cells(spark, sf001), device.DEVICE_RANGES)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "SortMergeJoin" not in plan
