"""Operators on cell tables: key scans, version selection and reshaping of
versions.

All of them take a DataFrame with the six cell columns (see
``tessera.sources.cellstore``) and return a DataFrame; none collects data.
Version selection is an aggregate with a partial (map-side) step, so a hot
row key that holds a large share of all versions is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import has_prefix, in_any_range
from tessera.functions.versions import CELL_COLUMNS, COLUMN_KEY, is_column, newest, version, version_order
from tessera.operators.ordered import with_total_before


def key_range_scan(cells: DataFrame, ranges) -> DataFrame:
    """Cell versions whose key lies in any half-open range ``[start, end)``.

    Keys compare as unsigned bytes; ``end=None`` is unbounded; a range whose
    start is not below its end selects nothing; a row in two overlapping
    ranges is returned once. Each bound is a plain comparison, so it reaches
    the Parquet scan as a pushed filter.
    """
    return cells.filter(in_any_range(F.col("row_key"), ranges))


def key_prefix_scan(cells: DataFrame, prefix) -> DataFrame:
    """Cell versions whose key starts with the bytes of ``prefix``.

    The prefix is turned into the range ``[prefix, successor)``, which the
    scan can push down; the empty prefix selects everything.
    """
    return cells.filter(has_prefix(F.col("row_key"), prefix))


def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every column (row_key, family, qualifier)."""
    return (cells.groupBy(*COLUMN_KEY)
            .agg(newest().alias("v"))
            .select(*COLUMN_KEY, "v.ts_micros", "v.seq", "v.value"))


def newest_versions(cells: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest distinct versions of every column.

    ``dense_rank`` gives exact copies the same rank, so the limit counts
    distinct versions; Spark plans the ``<= n`` filter as a window group
    limit that trims each partition before the shuffle. The small result is
    then de-duplicated.
    """
    w = Window.partitionBy(*COLUMN_KEY).orderBy(*version_order())
    return (cells.withColumn("_rank", F.dense_rank().over(w))
            .filter(F.col("_rank") <= n)
            .select(*CELL_COLUMNS)
            .dropDuplicates(CELL_COLUMNS))


def cells_as_of(cells: DataFrame, ts_micros: int) -> DataFrame:
    """Each column's newest version with a version time at or before
    ``ts_micros``; columns with only later versions are absent."""
    return newest_cells(cells.filter(F.col("ts_micros") <= F.lit(ts_micros)))


def latest_columns(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per key with the newest version struct of each named column.

    ``columns`` maps an output name to ``(family, qualifier)``. Rows are not
    filtered to those columns before grouping, so a key that lacks one of
    them still appears, with NULL for it. One aggregate for all columns.
    """
    aggs = [newest(is_column(fam, q)).alias(name) for name, (fam, q) in columns.items()]
    return cells.groupBy("row_key").agg(*aggs)


def pivot_latest_values(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per key with the raw newest value of each named column; a
    column the key never wrote is NULL, an empty value stays empty."""
    latest = latest_columns(cells, columns)
    return latest.select("row_key", *[F.col(f"{name}.value").alias(name) for name in columns])


def cell_lookup(cells: DataFrame, family: str, qualifier) -> DataFrame:
    """Each key's newest value of one column, NULL when the key lacks it."""
    return pivot_latest_values(cells, {"value": (family, qualifier)})


def nested_rows(cells: DataFrame, max_versions: int | None = None) -> DataFrame:
    """One row per key: ``cells`` maps family -> qualifier -> versions,
    newest first, each version once.

    With ``max_versions`` a key with more versions has several rows, numbered by
    ``part`` from 0, so that no row outgrows a task. Parts follow each other by
    family, qualifier and version, newest first.

    Step 1 groups per column and de-duplicates with ``collect_set`` (its
    partial step drops copies before the shuffle); step 2 groups per key and
    builds the two map levels with higher-order functions, so the data is
    shuffled twice and never sorted globally.
    """
    row = ["row_key"]
    if max_versions:
        cells, row = _with_parts(cells, max_versions), ["row_key", "part"]
    per_column = (cells.groupBy(*row, "family", "qualifier")
                  .agg(F.sort_array(F.collect_set(version()), asc=False).alias("versions")))
    per_key = per_column.groupBy(*row).agg(
        F.collect_list(F.struct("family", "qualifier", "versions")).alias("cols"))

    def family_map(cols: Column) -> Column:
        families = F.array_distinct(F.transform(cols, lambda c: c["family"]))
        return F.map_from_entries(F.transform(families, lambda f: F.struct(
            f.alias("key"),
            F.map_from_entries(F.transform(
                F.filter(cols, lambda c: c["family"] == f),
                lambda c: F.struct(c["qualifier"].alias("key"), c["versions"].alias("value")),
            )).alias("value"),
        )))

    return per_key.select(*row, family_map(F.col("cols")).alias("cells"))


def _with_parts(cells: DataFrame, size: int) -> DataFrame:
    """Distinct versions with ``part``: each key's versions dealt in order into
    parts of ``size``."""
    newest_first = [(-F.col(c)).alias(f"_{c}") for c in ("ts_micros", "seq")]
    distinct = cells.select(*CELL_COLUMNS).distinct().select("*", *newest_first, F.lit(1).cast("long").alias("_one"))
    placed = with_total_before(distinct, [*COLUMN_KEY, "_ts_micros", "_seq", "value"], "_one", "_at")
    first = placed.groupBy("row_key").agg(F.min("_at").alias("_first"))
    return placed.join(first, "row_key").select(
        *CELL_COLUMNS, F.floor((F.col("_at") - F.col("_first")) / size).alias("part"))


# A column's versions are cut into this many ranges of ``seq``.
LATE_BUCKETS = 4096


def late_versions(cells: DataFrame, buckets: int = LATE_BUCKETS) -> DataFrame:
    """Versions written (by ``seq``) after a newer version of the same column.

    A distinct version is late when some version of the same column with a
    smaller ``seq`` has a greater ``ts_micros``; ``lag_micros`` is that
    greatest earlier ``ts_micros`` minus its own.

    Every column's versions are cut into ranges of ``seq``, so that a column
    with very many versions is spread over tasks. Each range's greatest
    ``ts_micros`` is carried to the later ranges of its column (at most
    ``buckets`` rows, without values) and combined with a running maximum
    inside the range. Both frames end strictly below the current ``seq``.
    """
    distinct = cells.dropDuplicates(CELL_COLUMNS)
    spans = distinct.groupBy(*COLUMN_KEY).agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
    width = F.ceil((F.col("_hi").cast("decimal(20,0)") - F.col("_lo") + F.lit(1)) / F.lit(buckets))
    bucketed = distinct.join(spans, COLUMN_KEY).select(*CELL_COLUMNS, F.floor(
        (F.col("seq").cast("decimal(20,0)") - F.col("_lo")) / width).cast("long").alias("_b"))
    key = [*COLUMN_KEY, "_b"]
    per_bucket = bucketed.groupBy(*key).agg(F.max("ts_micros").alias("_bmax"))
    earlier = Window.partitionBy(*COLUMN_KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*key, F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*key).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    scanned = bucketed.join(carried, key).withColumn(
        "_prior_ts", F.greatest(F.max("ts_micros").over(inside), F.col("_carry")))
    return (scanned.filter(F.col("_prior_ts") > F.col("ts_micros"))
            .select(*CELL_COLUMNS, (F.col("_prior_ts") - F.col("ts_micros")).alias("lag_micros")))
