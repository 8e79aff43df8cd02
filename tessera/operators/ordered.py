"""What stands before a row: in its own group or in the whole table.

A window over a group sorts that group in one task, which a group with very
many rows does not fit. These functions cut groups into spans of their order,
work inside each span, and carry one small row from span to span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import run_dir

# A span covers 2 ** SPAN_BITS units of the order column: 72 minutes of
# microseconds.
SPAN_BITS = 32


def _with_carried(rows: DataFrame, keys: list[str], place: str, summary: Column, carry,
                  span_bits: int = SPAN_BITS) -> DataFrame:
    """``rows`` with ``_span`` and ``_carried``: what ``carry`` makes of the
    ``summary`` of the group's earlier spans, NULL in the first."""
    spans = rows.withColumn("_span", F.shiftright(place, span_bits))
    in_order = Window.partitionBy(*keys).orderBy("_span")
    carried = (spans.groupBy(*keys, "_span").agg(summary.alias("_summary"))
               .select(*keys, "_span", carry(in_order).alias("_carried")))
    return spans.join(carried, [*keys, "_span"], "left")


def with_previous(rows: DataFrame, keys: list[str], place: str, value: str, name: str,
                  span_bits: int = SPAN_BITS) -> DataFrame:
    """Add ``name``: the ``value`` of the row before in the group ``keys``, in
    ascending order of the BIGINT ``place``; NULL for the first.

    A group holds each place once, and ``value`` is never NULL. A span covers
    2 ** ``span_bits`` places."""
    carried = _with_carried(rows, keys, place, F.max_by(value, place), lambda w: F.lag("_summary").over(w), span_bits)
    inside = Window.partitionBy(*keys, "_span").orderBy(place)
    return carried.select(*rows.columns, F.coalesce(F.lag(value).over(inside), F.col("_carried")).alias(name))


def with_running_max(rows: DataFrame, keys: list[str], place: str, value: str, name: str,
                     span_bits: int = SPAN_BITS) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows of the group ``keys``
    at the same BIGINT ``place`` or before; NULL where there is none. Rows with
    a NULL key see only their own span."""
    carried = _with_carried(rows, keys, place, F.max(value), lambda w: F.max("_summary").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), span_bits)
    inside = Window.partitionBy(*keys, "_span").orderBy(place).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return carried.select(*rows.columns, F.greatest(F.max(value).over(inside), F.col("_carried")).alias(name))


def with_total_before(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows of the table that come
    before in ascending order of the columns ``order``, which name each row once.

    The rows are written in that order below the checkpoint folder. Sums run
    inside each file; what the files before hold is one number for each file.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "ordered")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_name"))
    files = stored.groupBy("_file").agg(F.min(F.struct(*order)).alias("_first"), F.sum(amount).alias("_held"))
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("_file", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum(amount).over(Window.partitionBy("_file").orderBy(*order)) - F.col(amount)
    return stored.withColumn("_inside", inside).join(before, "_file").select(
        *rows.columns, (F.col("_before") + F.col("_inside")).alias(name))
