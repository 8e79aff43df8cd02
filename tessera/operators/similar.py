"""Groups of rows whose names are equal but for single typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def groups_of_similar_names(rows: DataFrame, node: str, block: str, name: str) -> DataFrame:
    """``node`` (BIGINT) and ``group_id`` for every row that shares a group with
    another: rows with equal ``block`` whose names are equal or one inserted,
    removed or replaced code point apart are linked, and a group is all that links
    join. ``group_id`` is its smallest node. Nodes are distinct and nothing is NULL.

    Two names differ in one replaced code point if they are equal without it, and in
    one inserted code point if the longer is the other without it. So every name is
    looked up by its digests with one code point left out, and no pairs are compared.
    """
    # Rows with one name stand for each other, however many there are.
    names = rows.groupBy(block, name).agg(F.min(node).alias("node"))
    size = F.length(name)
    cut = names.where(size > 0).select(block, "node", F.explode(F.sequence(F.lit(1), size)).alias("at"), name).select(
        block, "node", "at", _digest(F.concat(F.left(name, F.col("at") - 1), F.substr(name, F.col("at") + 1))).alias("rest"))
    replaced = cut.select("node", F.min("node").over(Window.partitionBy(block, "at", "rest")).alias("other"))
    shorter = names.select(block, F.col("node").alias("other"), _digest(F.col(name)).alias("rest"))
    inserted = cut.join(shorter, [block, "rest"]).select("node", "other")
    links = replaced.union(inserted).where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b"))
    roots = connected_components(links).withColumnRenamed("root", "_root")
    joined = names.join(roots, "node", "left").select(block, name, F.coalesce("_root", "node").alias("group_id"))
    grouped = rows.join(joined, [block, name]).select(node, "group_id")
    several = grouped.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return grouped.join(several, "group_id").select(node, "group_id", "group_size")
