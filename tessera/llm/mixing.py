"""Mixing sources to target weights by Poisson replication.

Every source has a mean number of repetitions: its share of the target over its
share of the corpus. A document is repeated by a Poisson count with that mean,
found by inverting the distribution at a number between 0 and 1 that a hash of
the document gives. A lost task so repeats the same counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: Means are cut into parts of this size, as exp(-mean) must stay above 0.
PART = 16.0


def uniform(seed: int, *columns: Column) -> Column:
    """A number from 0 (exclusive) to 1 (exclusive) that depends on the columns and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)


def poisson_count(mean: Column, seed: int, *columns: Column) -> Column:
    """The Poisson count of a row with this mean. A mean above ``PART`` is the
    sum of independent counts of equal smaller means."""
    parts = F.greatest(F.lit(1), F.ceil(mean / PART)).cast("int")

    def one(part: Column) -> Column:
        share, u = mean / parts, uniform(seed, part, *columns)
        # The state is (count, term, total); it moves on while the total is below u.
        start = F.struct(F.lit(0).alias("k"), F.exp(-share).alias("term"), F.exp(-share).alias("total"))

        def step(s: Column, k: Column) -> Column:
            term = s["term"] * share / k
            return F.when(s["total"] < u, F.struct(k.alias("k"), term.alias("term"), (s["total"] + term).alias("total"))
                          ).otherwise(s)

        # No u below 1 - 2^-53 needs more steps than this.
        steps = F.sequence(F.lit(1), (share + 10 * F.sqrt(share) + 24).cast("int"))
        return F.aggregate(steps, start, step, lambda s: s["k"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), parts), one), F.lit(0), lambda a, b: a + b)


def repetition_rates(documents: DataFrame, targets: DataFrame | None = None, source_column: str = "source",
                     text_column: str = "text", flattening: float = 0.5) -> DataFrame:
    """``source`` and its mean ``rate`` of repetition, so that the expected
    number of characters stays that of ``documents`` while the sources' shares
    become the target's.

    ``targets`` (``source``, ``weight``) holds the target weights; sources that
    it lacks have weight 0. Without it, a source's weight is its number of
    characters to the power ``flattening``. A NULL source is a source of its own.
    """
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.greatest(F.lit(1), F.coalesce(F.length(text_column), F.lit(0)))).cast("double").alias("size"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flattening)))
    else:
        named = targets.select(F.col("source").alias("target"), F.col("weight").cast("double"))
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("target")), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return weighted.join(F.broadcast(totals)).select("source", F.coalesce(F.try_divide(
        F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")), F.lit(0.0)).alias("rate"))


def mix_sources(documents: DataFrame, targets: DataFrame | None = None, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text", flattening: float = 0.5,
                seed: int = 0) -> DataFrame:
    """``documents`` with every row repeated by its Poisson count and all rows
    in a random order across the whole output.

    Equal seeds give equal counts and order. Rows that repeat an id get equal
    counts. Keeps all columns and adds none; an empty table stays empty.
    """
    # Stored, the rates have a known size, so Spark sends them to the texts.
    rates = stored(repetition_rates(documents, targets, source_column, text_column, flattening).select(
        F.struct("source", "rate").alias("_mix")), "mixing-rates")
    joined = documents.join(rates, documents[source_column].eqNullSafe(F.col("_mix.source")))
    key = documents[id_column]
    copies = F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy")
    return (joined.withColumn("_count", poisson_count(F.col("_mix.rate"), seed, key)).where("_count > 0")
            .select(*[documents[c] for c in documents.columns], copies)
            .orderBy(F.xxhash64(F.lit(seed + 1), key, "_copy")).drop("_copy"))
