"""What each filter of a corpus does on its own, and what it only does because
of the filters that run before it.

The filters that have run so far are a set, and the sets form a lattice: every
order of the filters is a path from the empty set to the full one. A step removes
the rows that fail its filter and none of the set before, so it depends on that
set and not on the order within it. Rows are therefore counted once by the
filters they fail, the removals of each edge follow from these counts, and every
order reads its steps from the same edges. How often an edge is used, summed over
all orders, is the number of paths that reach its start times the number of paths
that leave its end; this weighs the edges for the Shapley value.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: The copies of one text are dealt into this many groups.
SHARES = 64


def paths_to_and_from(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters, one bit each, the number of orders in which it
    is reached from no filters, and in which all filters are reached from it."""
    states = 1 << filters
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(states):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(states)):
        for f in range(filters):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return reaching, leaving


def audit_filters(rows: DataFrame, part: Column, fails: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """One row per ``part``, order of the filters (``filter_order``, their names
    joined) and ``step`` from 1, zeros included.

    ``fails`` names the filters, with a condition that is true for the rows that
    fail; NULL passes. The counts are of rows of the part: ``kept`` after the step,
    ``removed`` in it, ``redundant`` (fail its filter but went earlier),
    ``unique_fails`` (fail its filter only), one column for each condition of
    ``losses`` (removed rows that meet it), and ``shapley``, what its filter
    removes summed over all orders; divided by their number this is the filter's
    Shapley value. Repeated rows count each time; an empty table gives no rows.

    The number of orders is the factorial of the number of filters, which bounds
    this to about eight.
    """
    names = list(fails)
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    counts = rows.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(condition).alias(name) for name, condition in losses.items()])

    reaching, leaving = paths_to_and_from(len(names))
    edges = [F.struct(F.lit(state).alias("before"), F.lit(i).alias("added"), F.lit(1 << i).alias("bit"),
                      F.lit(reaching[state] * leaving[state | 1 << i]).alias("uses"))
             for state in range(1 << len(names)) for i in range(len(names)) if not state >> i & 1]
    fails_it = F.col("failed").bitwiseAND(F.col("bit")) != 0
    went = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, amount: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    removals = (counts.select("*", F.explode(F.array(*edges)).alias("edge")).select("*", "edge.*")
                .groupBy("part", "before", "added", "uses").agg(
                    total((F.col("failed").bitwiseAND(F.col("before").bitwiseOR(F.col("bit")))) == 0).alias("kept"),
                    total(fails_it & ~went).alias("removed"), total(fails_it & went).alias("redundant"),
                    total(F.col("failed") == F.col("bit")).alias("unique_fails"),
                    *[total(fails_it & ~went, name).alias(name) for name in losses]))
    shapley = F.sum(F.col("removed") * F.col("uses")).over(Window.partitionBy("part", "added"))

    steps = [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
             for order in permutations(range(len(names))) for step in range(len(names))]
    orders = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, added int")
    return removals.withColumn("shapley", shapley).join(orders, ["before", "added"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley")


def text_faults(documents: DataFrame, keep: list[str], id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and what is wrong with its text:
    ``short`` (under 100 words), ``repetitive`` (under 80 % of the words differ),
    ``shouting`` (over 10 % of the characters are A-Z), ``symbols`` (holds one of
    ``#$%&*|``) and ``copied`` (the text of a smaller id). NULL texts are empty.
    Words stand between ASCII white space; upper and lower case differ.

    Texts are read once. Copies are found by SHA-256, joined to the smallest id of
    each text that several ids have.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    sizes = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))[0]
    read = stored(documents.select(
        *keep, F.col(id_column).alias("_id"), F.unhex(F.sha2(text, 256)).alias("_digest"), sizes.alias("_words"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)).alias("shouting"),
        text.rlike("[#$%&*|]").alias("symbols")), "text-faults")
    first = read.groupBy("_digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    # A text with very many copies meets its smallest id in many tasks.
    first = first.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = read.withColumn("_share", F.pmod(F.xxhash64("_id"), F.lit(SHARES)).cast("int"))
    return shared.join(first, ["_digest", "_share"], "left").select(
        *keep, (F.col("_words.all") < 100).alias("short"),
        (100 * F.col("_words.different") < 80 * F.col("_words.all")).alias("repetitive"), "shouting", "symbols",
        F.coalesce(F.col("_id") > F.col("_first"), F.lit(False)).alias("copied"))
