"""Jobs over the device-statistics cell table (``device_cells``).

Each job takes ``(spark, folder)``, reads ``device_cells.parquet`` from that
folder and returns a DataFrame. Jobs that must leave a table behind write it
below the session's checkpoint folder (``tessera.workspace``).

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import in_any_range, prefix_range
from tessera.functions.text import parse_long, utf8_text
from tessera.functions.versions import (
    CELL_COLUMNS,
    COLUMN_KEY,
    MICROS_PER_HOUR,
    is_column,
    newest,
    utc_day,
    version_order,
)
from tessera.operators import cells as cellops
from tessera.operators.ordered import with_previous, with_total_before
from tessera.operators.report import build_lines, join_lines, kind_of
from tessera.sources.cellstore import scan_cells, write_cells
from tessera.sources.tables import inline_source
from tessera.workspace import read_table, run_dir

# The device table's column layout: output name -> (family, qualifier).
DEVICE_COLUMNS = {
    "os_build": ("stats_summary", "os_build"),
    "os_name": ("stats_summary", "os_name"),
    "connected_cell": ("stats_summary", "connected_cell"),
    "connected_wifi": ("stats_summary", "connected_wifi"),
    "data_plan_01gb": ("cell_plan", "data_plan_01gb"),
    "data_plan_05gb": ("cell_plan", "data_plan_05gb"),
    "data_plan_10gb": ("cell_plan", "data_plan_10gb"),
    "battery_pct": ("stats_detail", "battery_pct"),
    "signal_dbm": ("stats_detail", "signal_dbm"),
}

# Device kinds by key prefix.
DEVICE_KINDS = {"phone": "phone#", "tablet": "tablet#"}

# 2026-11-01 00:00:00 UTC in epoch microseconds.
AS_OF_MICROS = 1_793_491_200_000_000


def device_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_cells")


# --- prefix reports ---------------------------------------------------------

def phone_build_report(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stats_summary:os_build of every key starting with ``phone#``,
    one ``Rowkey: <key>, os_build: <build>`` line per key; fails when a key
    in scope lacks the column or is not UTF-8."""
    lines = build_lines(device_cells(spark, folder), ["phone#"], "stats_summary", "os_build")
    return lines.select("row_key", F.col("value").alias("os_build"), "line")


PHONE_BUILD_REPORT_SQL = """
WITH scope AS (
  SELECT * FROM device_cells
  WHERE row_key >= 'phone#'::BLOB AND row_key < 'phone$'::BLOB
), latest AS (
  SELECT row_key, max(CASE WHEN family = 'stats_summary' AND qualifier = 'os_build'::BLOB
                      THEN struct_pack(t := ts_micros, s := seq, v := value) END) AS nv
  FROM scope GROUP BY row_key
)
SELECT decode(row_key) AS row_key,
       decode(nv.v) AS os_build,
       'Rowkey: ' || decode(row_key) || ', os_build: ' || decode(nv.v) AS line
FROM latest
WHERE CASE WHEN nv IS NULL THEN error('row key lacks os_build') ELSE true END
"""


def phone_build_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The phone# report as one text: lines in key order (unsigned bytes),
    joined by line feeds, no trailing line feed; empty when no key."""
    lines = build_lines(device_cells(spark, folder), ["phone#"], "stats_summary", "os_build")
    return join_lines(lines)


PHONE_BUILD_REPORT_TEXT_SQL = f"""
WITH r AS ({PHONE_BUILD_REPORT_SQL})
SELECT coalesce(string_agg(line, chr(10) ORDER BY encode(row_key)), '') AS report FROM r
"""


def multi_prefix_build_report(spark: SparkSession, folder: str) -> DataFrame:
    """Newest os_build of every phone# and tablet# key in one pass, tagged
    with the device kind."""
    lines = build_lines(device_cells(spark, folder), list(DEVICE_KINDS.values()),
                        "stats_summary", "os_build")
    return lines.select(kind_of(F.col("row_key_bytes"), DEVICE_KINDS).alias("kind"),
                        "row_key", F.col("value").alias("os_build"), "line")


MULTI_PREFIX_BUILD_REPORT_SQL = """
WITH scope AS (
  SELECT * FROM device_cells
  WHERE (row_key >= 'phone#'::BLOB AND row_key < 'phone$'::BLOB)
     OR (row_key >= 'tablet#'::BLOB AND row_key < 'tablet$'::BLOB)
), latest AS (
  SELECT row_key, max(CASE WHEN family = 'stats_summary' AND qualifier = 'os_build'::BLOB
                      THEN struct_pack(t := ts_micros, s := seq, v := value) END) AS nv
  FROM scope GROUP BY row_key
)
SELECT CASE WHEN row_key >= 'phone#'::BLOB AND row_key < 'phone$'::BLOB THEN 'phone' ELSE 'tablet' END AS kind,
       decode(row_key) AS row_key, decode(nv.v) AS os_build,
       'Rowkey: ' || decode(row_key) || ', os_build: ' || decode(nv.v) AS line
FROM latest
WHERE CASE WHEN nv IS NULL THEN error('row key lacks os_build') ELSE true END
"""


# --- key scans ----------------------------------------------------------------

def key_prefix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All cell versions whose key starts with ``tablet#``."""
    return cellops.key_prefix_scan(device_cells(spark, folder), "tablet#")


KEY_PREFIX_CELLS_SQL = """
SELECT * FROM device_cells WHERE row_key >= 'tablet#'::BLOB AND row_key < 'tablet$'::BLOB
"""

# The two half-open ranges of the range-scan job.
KEY_RANGES = [(b"phone#1", b"phone#3"), (b"tablet#", b"tablet$")]


def key_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All cell versions with a key in [phone#1, phone#3) or [tablet#, tablet$)."""
    return cellops.key_range_scan(device_cells(spark, folder), KEY_RANGES)


KEY_RANGE_SCAN_SQL = """
SELECT * FROM device_cells
WHERE (row_key >= 'phone#1'::BLOB AND row_key < 'phone#3'::BLOB)
   OR (row_key >= 'tablet#'::BLOB AND row_key < 'tablet$'::BLOB)
"""


# --- version selection ----------------------------------------------------------

_NEWEST_RANK_SQL = """
  dense_rank() OVER (PARTITION BY row_key, family, qualifier
                     ORDER BY ts_micros DESC, seq DESC, value DESC)
"""


def newest_versions_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """The two newest distinct versions of every column of every key."""
    return cellops.newest_versions(device_cells(spark, folder), 2)


NEWEST_VERSIONS_PER_COLUMN_SQL = f"""
SELECT DISTINCT row_key, family, qualifier, ts_micros, seq, value
FROM (SELECT *, {_NEWEST_RANK_SQL} AS rk FROM device_cells) WHERE rk <= 2
"""


def wide_nested_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key: family -> qualifier -> versions, newest first."""
    return cellops.nested_rows(device_cells(spark, folder))


def device_latest_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key with the raw newest value of each device column."""
    return cellops.pivot_latest_values(device_cells(spark, folder), DEVICE_COLUMNS)


def _pivot_sql(columns: dict) -> str:
    parts = []
    for name, (fam, q) in columns.items():
        parts.append(
            f"max(CASE WHEN family = '{fam}' AND qualifier = '{q}'::BLOB "
            f"THEN struct_pack(t := ts_micros, s := seq, v := value) END).v AS {name}")
    return "SELECT row_key, " + ", ".join(parts) + " FROM device_cells GROUP BY row_key"


DEVICE_LATEST_WIDE_ROWS_SQL = _pivot_sql(DEVICE_COLUMNS)


def cells_as_of_read(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's value as it stood at 2026-11-01 00:00 UTC."""
    return cellops.cells_as_of(device_cells(spark, folder), AS_OF_MICROS)


CELLS_AS_OF_READ_SQL = f"""
SELECT row_key, family, qualifier, ts_micros, seq, value FROM (
  SELECT *, {_NEWEST_RANK_SQL} AS rk FROM (SELECT DISTINCT * FROM device_cells) WHERE ts_micros <= {AS_OF_MICROS}
) WHERE rk = 1
"""


def cell_version_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new cell table holding only the newest version of every
    column, and return its rows. The source table is not touched."""
    target = run_dir(spark, "compacted_cells")
    write_cells(cellops.newest_cells(device_cells(spark, folder)), target, write_id="compaction")
    return scan_cells(spark, target)


CELL_VERSION_COMPACTION_SQL = f"""
SELECT row_key, family, qualifier, ts_micros, seq, value FROM (
  SELECT *, {_NEWEST_RANK_SQL} AS rk FROM (SELECT DISTINCT * FROM device_cells)
) WHERE rk = 1
"""


def cells_idempotent_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write device_cells into an empty cell table twice under one write id
    and return the distinct rows readable afterwards: the second write
    replaces the first write's files instead of adding versions."""
    target = run_dir(spark, "cells")
    batch = device_cells(spark, folder)
    write_cells(batch, target, write_id="device_cells-load")
    write_cells(batch, target, write_id="device_cells-load")
    return scan_cells(spark, target).dropDuplicates(CELL_COLUMNS)


CELLS_IDEMPOTENT_WRITE_SQL = """
SELECT DISTINCT row_key, family, qualifier, ts_micros, seq, value FROM device_cells
"""


# --- device fleet views -------------------------------------------------------------

def _newest_builds(cells: DataFrame) -> DataFrame:
    scope = in_any_range(F.col("row_key"), [prefix_range(p) for p in DEVICE_KINDS.values()])
    return cellops.newest_cells(
        cells.filter(scope & is_column("stats_summary", "os_build")))


def os_build_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Phones and tablets counted by their current OS build (raw bytes)."""
    builds = _newest_builds(device_cells(spark, folder))
    return (builds.select(kind_of(F.col("row_key"), DEVICE_KINDS).alias("kind"),
                          F.col("value").alias("os_build"))
            .groupBy("kind", "os_build").agg(F.count(F.lit(1)).alias("devices")))


OS_BUILD_DEVICE_COUNTS_SQL = f"""
WITH latest AS (
  SELECT row_key, value FROM (
    SELECT *, {_NEWEST_RANK_SQL} AS rk FROM (SELECT DISTINCT * FROM device_cells)
    WHERE family = 'stats_summary' AND qualifier = 'os_build'::BLOB
      AND ((row_key >= 'phone#'::BLOB AND row_key < 'phone$'::BLOB)
        OR (row_key >= 'tablet#'::BLOB AND row_key < 'tablet$'::BLOB))
  ) WHERE rk = 1
)
SELECT CASE WHEN row_key >= 'phone#'::BLOB AND row_key < 'phone$'::BLOB THEN 'phone' ELSE 'tablet' END AS kind,
       value AS os_build, count(*) AS devices
FROM latest GROUP BY ALL
"""


def os_build_upgrades(spark: SparkSession, folder: str) -> DataFrame:
    """For every key with two or more distinct os_build versions: the newest
    value, the one before it, and whether they differ."""
    builds = device_cells(spark, folder).filter(is_column("stats_summary", "os_build"))
    top2 = cellops.newest_versions(builds, 2)
    w = Window.partitionBy("row_key").orderBy(*version_order())
    ranked = top2.withColumn("_rank", F.row_number().over(w))
    pairs = ranked.groupBy("row_key").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("value"))).alias("newest"),
        F.max(F.when(F.col("_rank") == 2, F.col("value"))).alias("previous"),
        F.max("_rank").alias("_n"))
    return (pairs.filter(F.col("_n") >= 2)
            .select("row_key", "newest", "previous",
                    (F.col("newest") != F.col("previous")).alias("changed")))


OS_BUILD_UPGRADES_SQL = f"""
WITH v AS (
  SELECT row_key, value, dense_rank() OVER (PARTITION BY row_key
         ORDER BY ts_micros DESC, seq DESC, value DESC) AS rk
  FROM (SELECT DISTINCT * FROM device_cells
        WHERE family = 'stats_summary' AND qualifier = 'os_build'::BLOB)
)
SELECT row_key, max(value) FILTER (WHERE rk = 1) AS newest,
       max(value) FILTER (WHERE rk = 2) AS previous,
       max(value) FILTER (WHERE rk = 1) <> max(value) FILTER (WHERE rk = 2) AS changed
FROM v GROUP BY row_key HAVING max(rk) >= 2
"""


# --- table health ---------------------------------------------------------------------

def busiest_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most distinct cell versions (ties by key)."""
    per_key = (device_cells(spark, folder).select(*CELL_COLUMNS).distinct()
               .groupBy("row_key").agg(F.count(F.lit(1)).alias("versions")))
    top = per_key.orderBy(F.col("versions").desc(), F.col("row_key").asc()).limit(10)
    w = Window.orderBy(F.col("versions").desc(), F.col("row_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "row_key", "versions")


BUSIEST_ROW_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, row_key) AS INTEGER) AS rank, row_key, versions
FROM (SELECT row_key, count(*) AS versions FROM (SELECT DISTINCT * FROM device_cells) GROUP BY row_key)
ORDER BY versions DESC, row_key LIMIT 10
"""


def cell_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and qualifier: distinct keys, distinct versions, stored
    value bytes over distinct versions, and the newest version time.

    Aggregated per (family, qualifier, key) first, so the second step sees
    one row per column of each key and counts keys without a distinct pass.
    Only the value's length travels through the shuffles.
    """
    versions = device_cells(spark, folder).select(*CELL_COLUMNS)
    distinct = versions.distinct().withColumn("len", F.length("value"))
    per_key = distinct.groupBy("family", "qualifier", "row_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("len").alias("b"),
        F.max("ts_micros").alias("t"))
    return per_key.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").alias("versions"),
        F.sum("b").cast("bigint").alias("value_bytes"), F.max("t").alias("newest_ts"))


CELL_COLUMN_STATS_SQL = """
SELECT family, qualifier, count(DISTINCT row_key) AS keys, count(*) AS versions,
       sum(octet_length(value))::BIGINT AS value_bytes, max(ts_micros) AS newest_ts
FROM (SELECT DISTINCT * FROM device_cells) GROUP BY family, qualifier
"""


def cell_writes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cell versions and distinct keys per UTC day and family."""
    distinct = device_cells(spark, folder).select(*CELL_COLUMNS).distinct()
    per_key = (distinct.select(utc_day("ts_micros").alias("day"), "family", "row_key")
               .groupBy("day", "family", "row_key").agg(F.count(F.lit(1)).alias("n")))
    return per_key.groupBy("day", "family").agg(
        F.sum("n").alias("versions"), F.count(F.lit(1)).alias("keys"))


CELL_WRITES_PER_DAY_SQL = """
SELECT CAST(make_timestamp(ts_micros) AS DATE) AS day, family,
       count(*) AS versions, count(DISTINCT row_key) AS keys
FROM (SELECT DISTINCT * FROM device_cells) GROUP BY ALL
"""


def late_cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions written (by seq) after a newer version of the same column,
    with how far behind they are."""
    return cellops.late_versions(device_cells(spark, folder))


LATE_CELL_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_cells),
p AS (
  SELECT *, max(ts_micros) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
  FROM d
)
SELECT row_key, family, qualifier, ts_micros, seq, value, prior_ts - ts_micros AS lag_micros
FROM p WHERE prior_ts > ts_micros
"""


# Sketch size of the distinct-device estimate: 2^16 registers, about 0.4%
# relative standard error; small counts are kept exactly.
DEVICE_SKETCH_LG_K = 16


def approx_devices_per_build(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per os_build value over all versions.

    HyperLogLog sketches (Apache DataSketches) are built per partition and
    merged across partitions, so a build reported by a huge number of
    devices never gathers its keys in one task; a sketch keeps exact values
    while a build has few devices, where one hash collision would otherwise
    be a large relative error.
    """
    builds = device_cells(spark, folder).filter(is_column("stats_summary", "os_build"))
    return builds.groupBy(F.col("value").alias("os_build")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("row_key", DEVICE_SKETCH_LG_K)).cast("double")
        .alias("devices_est"))


# Versions younger than this, measured back from the table's newest version
# time, survive retention compaction.
RETENTION_MICROS = 30 * 86_400_000_000


def cell_ttl_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new cell table keeping every distinct version written within
    30 days of the table's newest version time, plus the newest version of
    every column however old, and return its rows.

    The cutoff is a scalar subquery over the table; the newest versions come
    from the partially aggregated newest-cell read, and the union is made
    distinct before it is written.
    """
    cells = device_cells(spark, folder)
    cutoff = cells.agg(F.max("ts_micros")).scalar() - F.lit(RETENTION_MICROS)
    recent = cells.filter(F.col("ts_micros") >= cutoff).select(*CELL_COLUMNS)
    kept = recent.unionByName(cellops.newest_cells(cells)).dropDuplicates(CELL_COLUMNS)
    target = run_dir(spark, "ttl_cells")
    write_cells(kept, target, write_id="ttl-compaction")
    return scan_cells(spark, target)


CELL_TTL_COMPACTION_SQL = f"""
SELECT DISTINCT row_key, family, qualifier, ts_micros, seq, value FROM device_cells
WHERE ts_micros >= (SELECT max(ts_micros) FROM device_cells) - {30 * 86_400_000_000}
UNION
SELECT row_key, family, qualifier, ts_micros, seq, value FROM (
  SELECT *, {_NEWEST_RANK_SQL} AS rk FROM (SELECT DISTINCT * FROM device_cells)
) WHERE rk = 1
"""


# --- device health ------------------------------------------------------------

# Battery percentage points an hour above which a device drains fast.
FAST_DRAIN_PER_HOUR = 1.0


def battery_drain(cells: DataFrame, threshold: float = FAST_DRAIN_PER_HOUR) -> DataFrame:
    """Each device's newest battery level against the one at the version time
    before it, how fast it fell, and whether that is faster than ``threshold``
    points an hour. A level that is no integer from 0 to 100 is NULL."""
    level = parse_long(utf8_text(F.col("v.value")), spaces=False)
    # One level for each version time, then the two newest times of each key:
    # both steps shrink the rows before they are shuffled.
    times = (cells.filter(is_column("stats_detail", "battery_pct"))
             .groupBy("row_key", "ts_micros").agg(F.max(F.struct("seq", "value")).alias("v")))
    rank = F.row_number().over(Window.partitionBy("row_key").orderBy(F.col("ts_micros").desc()))
    newest = times.withColumn("rank", rank).filter(F.col("rank") <= 2).select(
        "row_key", "rank", "ts_micros", F.when(level.between(0, 100), level).alias("pct"))

    def at(rank: int, column: str):
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    hours = (at(1, "ts_micros") - at(2, "ts_micros")) / F.lit(MICROS_PER_HOUR)
    compared = newest.groupBy("row_key").agg(
        at(1, "pct").alias("newest_pct"), at(2, "pct").alias("previous_pct"), hours.alias("hours"))
    drop = (F.col("previous_pct") - F.col("newest_pct")) / F.col("hours")
    return compared.withColumn("drop_per_hour", drop).withColumn(
        "fast_drain", F.coalesce(F.col("drop_per_hour") > threshold, F.lit(False)))


def device_battery_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose battery level is known, with those that drain fast flagged."""
    return battery_drain(device_cells(spark, folder))


DEVICE_BATTERY_DRAIN_SQL = f"""
WITH times AS (
  SELECT row_key, ts_micros, arg_max(value, (seq, value)) AS value FROM device_cells
  WHERE family = 'stats_detail' AND qualifier = 'battery_pct'::BLOB GROUP BY ALL
), levels AS (
  SELECT row_key, ts_micros, try(decode(value)) AS t,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) BETWEEN 0 AND 100
              THEN TRY_CAST(t AS BIGINT) END AS pct
  FROM times
), pairs AS (
  SELECT row_key, pct AS newest_pct, lag(pct) OVER w AS previous_pct,
         (ts_micros - lag(ts_micros) OVER w) / {MICROS_PER_HOUR}.0::DOUBLE AS hours
  FROM levels WINDOW w AS (PARTITION BY row_key ORDER BY ts_micros)
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ts_micros DESC) = 1
)
SELECT *, (previous_pct - newest_pct) / hours AS drop_per_hour,
       coalesce((previous_pct - newest_pct) / hours > {FAST_DRAIN_PER_HOUR}, false) AS fast_drain
FROM pairs
"""

# Allowed ranges: (family, qualifier, lowest, highest).
DEVICE_RANGES = [
    ("stats_detail", "battery_pct", 0, 100),
    ("stats_detail", "signal_dbm", -150, -1),
    ("stats_summary", "connected_cell", 0, 1),
    ("stats_summary", "connected_wifi", 0, 1),
]


def range_violations(cells: DataFrame, ranges: list[tuple[str, str, int, int]]) -> DataFrame:
    """Distinct cell versions that are no integer (``not_integer``) or lie
    outside their column's range (``out_of_range``). Columns without a range
    are not checked; no range, no rows. The ranges go to every task, so the
    versions of one column stay spread over the tasks that read them."""
    rules = inline_source(cells.sparkSession, ranges, "family string, name string, low long, high long").select(
        "family", F.encode("name", "UTF-8").alias("qualifier"), "low", "high")
    number = parse_long(utf8_text("value"), spaces=False)
    reason = F.when(number.isNull(), F.lit("not_integer")).when(
        ~number.between(F.col("low"), F.col("high")), F.lit("out_of_range"))
    checked = cells.join(F.broadcast(rules), ["family", "qualifier"]).withColumn("reason", reason)
    return checked.filter(F.col("reason").isNotNull()).select(*CELL_COLUMNS, "reason").distinct()


def cell_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored device values outside their allowed range, to find faulty writers."""
    return range_violations(device_cells(spark, folder), DEVICE_RANGES)


CELL_RULE_VIOLATIONS_SQL = f"""
WITH rules(family, name, low, high) AS (VALUES {", ".join(map(str, DEVICE_RANGES))}),
checked AS (
  SELECT DISTINCT c.row_key, c.family, c.qualifier, c.ts_micros, c.seq, c.value, low, high,
         try(decode(c.value)) AS t,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS n
  FROM device_cells c JOIN rules r ON c.family = r.family AND c.qualifier = encode(r.name)
)
SELECT row_key, family, qualifier, ts_micros, seq, value,
       CASE WHEN n IS NULL THEN 'not_integer' ELSE 'out_of_range' END AS reason
FROM checked WHERE n IS NULL OR n NOT BETWEEN low AND high
"""


# --- history and table layout ---------------------------------------------------

def value_periods(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Each key's values of one column as periods ``[valid_from, valid_to)``;
    the last has no end. Neighbouring versions with equal values are one period.

    Of versions with the same time the one with the greatest ``seq`` counts."""
    times = (cells.filter(is_column(family, qualifier)).groupBy("row_key", "ts_micros")
             .agg(F.max(F.struct("seq", "value")).alias("v"))
             .select("row_key", F.col("ts_micros").alias("valid_from"), "v.value"))
    compared = with_previous(times, ["row_key"], "valid_from", "value", "earlier")
    starts = compared.filter(F.col("earlier").isNull() | (F.col("earlier") != F.col("value"))).select(
        "row_key", "value", "valid_from", (-F.col("valid_from")).alias("backwards"))
    return with_previous(starts, ["row_key"], "backwards", "valid_from", "valid_to").drop("backwards")


def device_build_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which OS build every device ran when, for joins on a point in time."""
    periods = value_periods(device_cells(spark, folder), "stats_summary", "os_build")
    return periods.withColumnRenamed("value", "os_build")


DEVICE_BUILD_HISTORY_SQL = """
WITH times AS (
  SELECT row_key, ts_micros, max(struct_pack(s := seq, v := value)).v AS os_build FROM device_cells
  WHERE family = 'stats_summary' AND qualifier = 'os_build'::BLOB GROUP BY ALL
), starts AS (
  SELECT * FROM times
  QUALIFY lag(os_build) OVER (PARTITION BY row_key ORDER BY ts_micros) IS DISTINCT FROM os_build
)
SELECT row_key, os_build, ts_micros AS valid_from,
       lead(ts_micros) OVER (PARTITION BY row_key ORDER BY ts_micros) AS valid_to
FROM starts
"""

# 2026-10-01 00:00:00 UTC in epoch microseconds.
CHANGES_FROM_MICROS = 1_790_812_800_000_000


def changes_between(cells: DataFrame, start: int, end: int) -> DataFrame:
    """Columns whose value at the instant ``end`` differs from that at ``start``
    or was not there yet, with both values and the new one's version time. One
    aggregate finds both newest versions."""
    found = cells.filter(F.col("ts_micros") <= end).groupBy(*COLUMN_KEY).agg(
        newest(F.col("ts_micros") <= start).alias("old"), newest().alias("new"))
    return found.filter(F.col("old").isNull() | (F.col("old.value") != F.col("new.value"))).select(
        *COLUMN_KEY, F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"), "new.ts_micros")


def cell_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the device table in October 2026."""
    return changes_between(device_cells(spark, folder), CHANGES_FROM_MICROS, AS_OF_MICROS)


CELL_CHANGES_BETWEEN_SQL = f"""
WITH n AS (
  SELECT row_key, family, qualifier,
         max(struct_pack(t := ts_micros, s := seq, v := value)) FILTER (WHERE ts_micros <= {CHANGES_FROM_MICROS}) AS o,
         max(struct_pack(t := ts_micros, s := seq, v := value)) AS n
  FROM device_cells WHERE ts_micros <= {AS_OF_MICROS} GROUP BY ALL
)
SELECT row_key, family, qualifier, o.v AS old_value, n.v AS new_value, n.t AS ts_micros
FROM n WHERE o IS NULL OR o.v <> n.v
"""

# Ranges that a new table is split into before a bulk load.
TABLE_RANGES = 16


def key_ranges(cells: DataFrame, ranges: int) -> DataFrame:
    """Cut the keys into ``ranges`` ranges with about equally many distinct cell
    versions. A key is never divided, so one with very many versions can leave
    the range numbers after it out."""
    counts = cells.dropDuplicates(CELL_COLUMNS).groupBy("row_key").agg(F.count(F.lit(1)).alias("versions"))
    placed = with_total_before(counts, ["row_key"], "versions", "before")
    total = placed.agg(F.sum("versions")).scalar()
    share = F.col("before") * ranges
    # Whole-number division, exact for any count.
    range_no = (F.lit(1) + (share - share % total) / total).cast("int")
    return placed.groupBy(range_no.alias("range_no")).agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        F.count(F.lit(1)).alias("keys"), F.sum("versions").alias("versions"))


def cell_table_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Key ranges to split a new copy of the device table by."""
    return key_ranges(device_cells(spark, folder), TABLE_RANGES)


CELL_TABLE_SPLIT_POINTS_SQL = f"""
WITH k AS (
  SELECT row_key, count(*) AS n
  FROM (SELECT DISTINCT row_key, family, qualifier, ts_micros, seq, value FROM device_cells) GROUP BY row_key
), b AS (
  SELECT *, sum(n) OVER (ORDER BY row_key) - n AS before, sum(n) OVER () AS total FROM k
)
SELECT (1 + {TABLE_RANGES} * before // total)::INT AS range_no, min(row_key) AS first_key, max(row_key) AS last_key,
       count(*) AS keys, sum(n)::BIGINT AS versions
FROM b GROUP BY 1
"""
