"""How far apart requests for the same key lie, counted in other keys.

A cache that drops the key unused for longest still holds a key when fewer other
keys than its capacity were asked for since the key's last request. This distance
gives the hits of a cache of every size in one pass over the log.

Between two requests for a key lie as many different keys as there are requests,
less those whose own last request lies there too. These are the pairs of
neighbouring requests for one key that begin and end inside the pair, and they
are counted digit by digit: two places first differ in one digit of their number,
and where the digits before are equal, a count in order of the pairs' beginnings
tells how many smaller digits came before. No step holds more than a block of
places or a file of the ordered pairs in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import with_previous, with_total_before
from tessera.workspace import run_dir

#: Bits of one digit, and of the places that one task compares on its own.
DIGIT_BITS = 4
BLOCK_BITS = 16


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _digit(shift: int) -> Column:
    return F.shiftright("end", shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")


def _smaller_digits(digit: Column) -> list[Column]:
    """For every digit from 1 on, 1 if the row's digit is smaller."""
    return [(digit < k).cast("int") for k in range(1, 1 << DIGIT_BITS)]


def _pick(counts: list[Column], digit: Column) -> Column:
    """The count that belongs to the row's own digit; nothing is below digit 0."""
    return F.when(digit == 0, F.lit(0)).otherwise(F.get(F.array(*counts), digit - 1)).cast("long")


def _inside_blocks(pairs: DataFrame, bits: int) -> DataFrame:
    """What the digits below ``bits`` tell, with each block of places in one task."""
    counts = []
    for shift in range(0, bits, DIGIT_BITS):
        later = Window.partitionBy("_block", F.shiftright("end", shift + DIGIT_BITS)).orderBy(F.desc("start"))
        counts.append(_pick([F.sum(s).over(later) for s in _smaller_digits(_digit(shift))], _digit(shift)))
    blocks = pairs.withColumn("_block", F.shiftright("end", bits)).repartition("_block")
    return blocks.select("start", "end", reduce(Column.__add__, counts).alias("inside"))


def _across_blocks(pairs: DataFrame, shift: int) -> DataFrame:
    """What the digit at ``shift`` tells. Groups may be as large as the table, so
    they are put in order over many files; sums run inside each file, and one row
    for each file and group tells what the files before hold."""
    group = F.shiftright("end", shift + DIGIT_BITS).alias("_group")
    line = _written(
        pairs.select("start", "end", group).repartitionByRange("_group", F.desc("start"))
        .sortWithinPartitions("_group", F.desc("start")).withColumn("_file", F.spark_partition_id()), "reuse-order")
    smaller = _smaller_digits(_digit(shift))
    files = line.groupBy("_group", "_file").agg(*[F.sum(s).alias(f"_held{k}") for k, s in enumerate(smaller)])
    earlier = Window.partitionBy("_group").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("_group", "_file", F.array(*[
        F.coalesce(F.sum(f"_held{k}").over(earlier), F.lit(0)) for k in range(len(smaller))]).alias("_before"))
    here = Window.partitionBy("_group", "_file").orderBy(F.desc("start"))
    counted = line.withColumn("_here", _pick([F.sum(s).over(here) for s in smaller], _digit(shift)))
    held = F.when(_digit(shift) == 0, F.lit(0)).otherwise(F.get("_before", _digit(shift) - 1))
    return counted.join(before, ["_group", "_file"]).select("start", "end", (F.col("_here") + held).alias("inside"))


def pairs_inside(pairs: DataFrame, places: int, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``inside`` to pairs of places ``start`` < ``end`` below ``places``: how
    many other pairs begin after the start and end before the end. No two pairs
    share a start or an end."""
    parts = [_inside_blocks(pairs, block_bits)]
    parts += [_across_blocks(pairs, shift) for shift in range(block_bits, places.bit_length(), DIGIT_BITS)]
    return reduce(DataFrame.unionByName, parts).groupBy("start", "end").agg(F.sum("inside").alias("inside"))


def hits_by_capacity(requests: DataFrame, key: str, order: list[str], block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per ``capacity`` 1, 2, 4 and so on, up to the first that holds all
    keys: the ``requests``, the ``hits`` and the ``hit_rate`` that a cache of so many
    keys would have had, if it starts empty and drops the key unused for longest.

    ``order`` names each request once. Requests with a NULL key are left out;
    without any other there is no row.
    """
    asked = requests.where(F.col(key).isNotNull()).select(
        *order, F.col(key).alias("_key"), F.lit(1).cast("long").alias("_one"))
    placed = with_total_before(asked, order, "_one", "end").select("_key", "end")
    pairs = _written(with_previous(placed, ["_key"], "end", "end", "start", block_bits).select("start", "end"), "reuse-pairs")
    total, keys = pairs.agg(F.count("*"), F.count_if(F.col("start").isNull())).first()
    inside = pairs_inside(pairs.where("start is not null"), total, block_bits)
    between = F.col("end") - F.col("start") - 1 - F.col("inside")
    # The smallest power of two above the number of keys between.
    needed = inside.groupBy(F.when(between == 0, 0).otherwise(F.length(F.bin(between))).alias("_power")).agg(
        F.count("*").alias("_hits"))
    powers = requests.sparkSession.range(max(keys - 1, 0).bit_length() + 1 if keys else 0).select(
        F.col("id").cast("int").alias("_power"))
    smaller = F.coalesce(F.sum("_hits").over(Window.orderBy("_power")), F.lit(0))
    return powers.join(needed, "_power", "left").select(
        F.expr("shiftleft(1L, _power)").alias("capacity"), F.lit(total).cast("long").alias("requests"),
        smaller.alias("hits")).withColumn("hit_rate", F.col("hits") / F.col("requests"))
