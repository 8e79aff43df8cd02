"""Contiguous shards of nearly equal size.

All rows are put in order. What every partition holds is summed up, the totals of
the partitions before give each row the size that lies before it in the whole
table, and this line of sizes is cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: ``monotonically_increasing_id`` keeps a row's partition above these bits.
ROW_BITS = 33


def assign_shards(rows: DataFrame, shards: int, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the place
    in the shard, which counts from 0 without gaps.

    Shards follow each other in ascending order of the columns ``order``, NULL
    first; rows that are equal there keep the order they are read in, so repeated
    rows get places of their own. A row is in the shard that its middle falls
    into, so a shard is off its equal part by one row's ``size`` at most, a
    BIGINT above 0. Where a row is larger than a shard's part, shards beside it
    may be empty. An empty table gives no rows. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced.

    Rows move once, into their order; every later step moves sizes only.
    """
    line = stored(
        rows.drop("shard", "slot").withColumn("_read", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_read").sortWithinPartitions(*order, "_read").drop("_read")
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_place", ROW_BITS)), "shard-order")

    parts = Window.orderBy("_part")
    totals = line.groupBy("_part").agg(F.sum(size).alias("_held")).select(
        "_part", (F.sum("_held").over(parts) - F.col("_held")).alias("_before"),
        F.sum("_held").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))
    reached = F.sum(size).over(Window.partitionBy("_part").orderBy("_place"))
    cut = (line.select("_part", "_place", (2 * reached - F.col(size)).alias("_middle")).join(totals, "_part")
           .withColumn("shard", F.expr(f"(2 * _before + _middle) * {shards} DIV (2 * _all)").cast("int")))

    # A partition's rows of one shard lie side by side, so one row tells where they are.
    runs = cut.groupBy("_part", "shard").agg(F.min("_place").alias("_from"), F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_rows")
    runs = stored(runs.withColumn("_slot", earlier), "shard-runs")
    here = (line["_part"] == runs["_part"]) & (line["_place"] >= runs["_from"]) & (
        line["_place"] < runs["_from"] + runs["_rows"])
    return line.join(runs, here).select(
        *[line[c] for c in line.columns if c not in ("_place", "_part")], "shard",
        (F.col("_slot") + F.col("_place") - F.col("_from")).alias("slot"))


def text_size(text: str = "text"):
    """The UTF-8 bytes of a text and 8 for its record; NULL has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(documents: DataFrame, path: str, shards: int, order: list[str], text: str = "text") -> None:
    """Write ``documents`` as Parquet with one folder ``shard=N`` for each shard,
    whose files hold the ``slot`` of every row. ``path`` must not exist."""
    placed = assign_shards(documents.withColumn("_size", text_size(text)), shards, order, "_size").drop("_size")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
