"""Jobs that move records between typed tables and cell tables.

- ``cells_snapshot_to_table``: replace a typed table with one row per key of
  ``record_cells`` (newest ``cf:field2`` as integer, ``cf:field3`` as float);
  any bad key or value fails the job and leaves the previous rows readable.
- ``cells_to_rows_flagged``: the same conversion, flagging instead of failing.
- ``table_export_to_cells``: export ``export_rows`` as ``cf`` cells.
- ``export_round_trip_check``: export then import and compare the values.
- ``account_table_restore``: accounts exported as of their own update times and
  rebuilt as a typed table from the stored cells.
- ``device_snapshot_to_table``: the device table's newest statistics as a
  typed table, with unparseable values flagged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.report import require
from tessera.operators.reshape import (
    cells_to_rows,
    cells_to_rows_optional,
    key_is_usable,
    rows_to_cells,
    transcode_columns,
)
from tessera.sources.cellstore import now_micros, scan_cells, write_cells
from tessera.sources.tables import query_source, table_replace, table_scan
from tessera.workspace import read_table, run_dir, unique_table_name

# Import layout of record cells: output column -> (family, qualifier, parser).
RECORD_COLUMNS = {
    "field2": ("cf", "field2", "bigint"),
    "field3": ("cf", "field3", "double"),
}

RECORD_SCHEMA = T.StructType([
    T.StructField("field1", T.StringType()),
    T.StructField("field2", T.LongType()),
    T.StructField("field3", T.DoubleType()),
])


def record_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_cells")


def cells_snapshot_to_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the typed table ``table`` (created when absent) with one row
    per key of record_cells and return its contents.

    Fails when a key is not UTF-8, lacks ``cf:field2`` or ``cf:field3``, or
    its newest value does not parse; the staged replace then leaves the
    table's earlier rows in place.
    """
    table = table or unique_table_name("records")
    rows = cells_to_rows(record_cells(spark, folder), RECORD_COLUMNS, key_as="field1", on_error="fail")
    table_replace(rows, table, schema=RECORD_SCHEMA)
    return table_scan(spark, table)


def cells_to_rows_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per key of record_cells with a ``bad`` list naming the
    missing or unparseable columns instead of failing."""
    return cells_to_rows(record_cells(spark, folder), RECORD_COLUMNS, key_as="field1", on_error="flag")


def _int_sql(t: str) -> str:
    return f"regexp_matches({t}, '^ *[+-]?[0-9]+ *$')"


def _dbl_sql(t: str) -> str:
    return (f"(regexp_matches({t}, '^ *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *$') "
            f"OR regexp_matches(lower(trim({t}, ' ')), '^[+-]?(inf|infinity|nan)$'))")


CELLS_TO_ROWS_FLAGGED_SQL = f"""
WITH latest AS (
  SELECT row_key,
    max(CASE WHEN family = 'cf' AND qualifier = 'field2'::BLOB
        THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS f2,
    max(CASE WHEN family = 'cf' AND qualifier = 'field3'::BLOB
        THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS f3
  FROM record_cells GROUP BY row_key
), txt AS (
  SELECT row_key, f2 IS NOT NULL AS has2, f3 IS NOT NULL AS has3,
         CASE WHEN f2 IS NOT NULL THEN try(decode(f2.v)) END AS t2,
         CASE WHEN f3 IS NOT NULL THEN try(decode(f3.v)) END AS t3
  FROM latest
), parsed AS (
  SELECT row_key, has2, has3,
    CASE WHEN {_int_sql('t2')} THEN try_cast(trim(t2, ' ') AS BIGINT) END AS v2,
    CASE WHEN {_dbl_sql('t3')}
         THEN CASE WHEN lower(trim(t3, ' ')) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
                   WHEN lower(trim(t3, ' ')) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
                   WHEN lower(trim(t3, ' ')) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
                   ELSE try_cast(trim(t3, ' ') AS DOUBLE) END END AS v3
  FROM txt
)
SELECT try(decode(row_key)) AS field1, v2 AS field2, v3 AS field3,
       list_filter([CASE WHEN v2 IS NULL THEN 'field2' END, CASE WHEN v3 IS NULL THEN 'field3' END],
                   lambda x: x IS NOT NULL) AS bad
FROM parsed
"""


def export_cells(rows: DataFrame) -> DataFrame:
    """Cells of ``export_rows``-shaped rows: key ``row_key``, family ``cf``,
    one cell per other non-NULL column, all with one write timestamp."""
    return rows_to_cells(rows, key="row_key", family="cf", ts_micros=F.lit(now_micros()))


def table_export_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Export export_rows as ``cf`` cells into a new cell table and return the
    written cells as text. Rows with a NULL or empty key are written to a
    quarantine folder instead. The rows are read once for both."""
    rows = read_table(spark, folder, "export_rows").persist(StorageLevel.DISK_ONLY)
    target = run_dir(spark, "export_cells")
    rows.filter(~F.coalesce(key_is_usable("row_key"), F.lit(False))) \
        .withColumn("reason", F.lit("empty_or_null_row_key")) \
        .write.mode("errorifexists").parquet(target + "-quarantine")
    write_cells(export_cells(rows), target, write_id="export")
    rows.unpersist()
    return scan_cells(spark, target).select(
        F.col("row_key").cast("string").alias("row_key"),
        F.col("qualifier").cast("string").alias("qualifier"),
        F.col("value").cast("string").alias("value"))


def typed_rows_text_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of export_rows as the UTF-8 bytes of the text that Python's
    ``str()`` gives, ``None`` for NULL, so exports of Python writers compare
    equal byte for byte. Rows with a NULL key are written to a quarantine folder
    instead."""
    rows = read_table(spark, folder, "export_rows")
    rows.filter(F.col("row_key").isNull()).write.parquet(run_dir(spark, "text_bytes-quarantine"))
    return transcode_columns(rows.filter(F.col("row_key").isNotNull()), dict.fromkeys(rows.columns, "bytes"),
                             null_text="None", python_text=True)


def export_query_to_cells(spark: SparkSession, sql: str, table: str, args: dict | None = None,
                          key: str = "row_key", family: str = "cf", **views) -> DataFrame:
    """Export the result of a SQL query (bound ``args``, optional ``views``)
    as cells of ``family`` into the cell table at ``table``: each row keyed
    by ``key``, every other non-NULL column a cell. Returns the cells
    written."""
    rows = query_source(spark, sql, args, **views)
    cells = rows_to_cells(rows, key=key, family=family, ts_micros=F.lit(now_micros()))
    write_cells(cells, table, write_id=f"export-{now_micros()}")
    return scan_cells(spark, table)


def export_round_trip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows to cells and import them back; for every key that occurs
    once with non-NULL field2 and field3, the imported values and whether
    they equal the originals (NaN equals NaN, -0.0 equals 0.0)."""
    rows = read_table(spark, folder, "export_rows")
    # Keys are counted with an aggregate (map-side partial counts), so a key
    # that repeats very often is never gathered into one task.
    once = (rows.filter(key_is_usable("row_key"))
            .groupBy("row_key")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("field2").alias("field2"),
                 F.first("field3").alias("field3"))
            .filter((F.col("_n") == 1) & F.col("field2").isNotNull() & F.col("field3").isNotNull())
            .select("row_key", "field2", "field3"))
    target = run_dir(spark, "round_trip_cells")
    write_cells(export_cells(rows), target, write_id="export")
    back = cells_to_rows(scan_cells(spark, target), RECORD_COLUMNS, key_as="row_key", on_error="flag")
    joined = once.join(back.select("row_key", F.col("field2").alias("field2_back"),
                                   F.col("field3").alias("field3_back")), "row_key", "left")
    same_double = (F.col("field3_back") == F.col("field3")) | (
        F.isnan("field3_back") & F.isnan("field3"))
    same = F.coalesce((F.col("field2_back") == F.col("field2")) & same_double, F.lit(False))
    return joined.select("row_key", "field2_back", "field3_back", same.alias("same"))


EXPORT_ROUND_TRIP_CHECK_SQL = """
WITH once AS (
  SELECT row_key, any_value(field2) AS field2, any_value(field3) AS field3
  FROM export_rows WHERE row_key IS NOT NULL AND row_key <> ''
  GROUP BY row_key HAVING count(*) = 1
)
SELECT row_key, field2 AS field2_back, field3 AS field3_back, true AS same
FROM once WHERE field2 IS NOT NULL AND field3 IS NOT NULL
"""


# Import layout of account cells: output column -> (family, qualifier, parser).
ACCOUNT_COLUMNS = {
    "field2": ("cf", "field2", "bigint"),
    "field3": ("cf", "field3", "double"),
    "tier": ("cf", "tier", "string"),
    "updated_at": ("cf", "updated_at", "timestamp"),
}

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("field2", T.LongType()),
    T.StructField("field3", T.DoubleType()),
    T.StructField("tier", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def export_accounts(rows: DataFrame, cells_path: str) -> None:
    """Write account rows to the cell table at ``cells_path``, each as of its
    ``updated_at``. Rows without a key or that time go to a quarantine folder.

    Rows with one key and time are ranked by a hash of their values, so that
    exporting them again gives the same newest versions."""
    usable = F.coalesce(key_is_usable("row_key"), F.lit(False)) & F.col("updated_at").isNotNull()
    rows.filter(~usable).write.parquet(run_dir(rows.sparkSession, "accounts-quarantine"))
    cells = rows_to_cells(rows.filter(usable), ts_micros=F.unix_micros("updated_at"), seq=F.xxhash64(*rows.columns))
    write_cells(cells, cells_path, write_id="accounts")


def restore_accounts(cells: DataFrame, table: str) -> None:
    """Replace the typed table ``table`` (created when absent) with the newest
    values that the cells hold for every account; fails on one that does not parse."""
    rows = cells_to_rows_optional(cells, ACCOUNT_COLUMNS, skip_bad_keys=False)
    whole = require(rows, F.size("bad") == 0, F.concat(F.lit("values of account "), "row_key", F.lit(" do not parse")))
    table_replace(whole.drop("bad"), table, schema=ACCOUNT_SCHEMA)


def account_table_restore(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Export the accounts to a cell table and rebuild the typed table from it."""
    table = table or unique_table_name("accounts")
    path = run_dir(spark, "account_cells")
    export_accounts(read_table(spark, folder, "export_rows"), path)
    restore_accounts(scan_cells(spark, path), table)
    return table_scan(spark, table)


# Device statistics import layout: output column -> (family, qualifier, parser).
DEVICE_SNAPSHOT_COLUMNS = {
    "os_build": ("stats_summary", "os_build", "string"),
    "os_name": ("stats_summary", "os_name", "string"),
    "battery_pct": ("stats_detail", "battery_pct", "bigint_bare"),
    "signal_dbm": ("stats_detail", "signal_dbm", "bigint_bare"),
    "connected_wifi": ("stats_summary", "connected_wifi", "boolean01"),
}

DEVICE_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("os_build", T.StringType()),
    T.StructField("os_name", T.StringType()),
    T.StructField("battery_pct", T.LongType()),
    T.StructField("signal_dbm", T.LongType()),
    T.StructField("connected_wifi", T.BooleanType()),
    T.StructField("bad", T.ArrayType(T.StringType())),
])


def device_snapshot_to_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace a typed table with the newest device statistics per UTF-8
    key, flagging values that do not decode or parse, and return it."""
    table = table or unique_table_name("device_snapshot")
    cells = read_table(spark, folder, "device_cells")
    rows = cells_to_rows_optional(cells, DEVICE_SNAPSHOT_COLUMNS, key_as="row_key", skip_bad_keys=True)
    table_replace(rows, table, schema=DEVICE_SNAPSHOT_SCHEMA)
    return table_scan(spark, table)


DEVICE_SNAPSHOT_TO_TABLE_SQL = """
WITH latest AS (
  SELECT row_key,
    max(CASE WHEN family = 'stats_summary' AND qualifier = 'os_build'::BLOB THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS ob,
    max(CASE WHEN family = 'stats_summary' AND qualifier = 'os_name'::BLOB THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS onm,
    max(CASE WHEN family = 'stats_detail' AND qualifier = 'battery_pct'::BLOB THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS bp,
    max(CASE WHEN family = 'stats_detail' AND qualifier = 'signal_dbm'::BLOB THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS sd,
    max(CASE WHEN family = 'stats_summary' AND qualifier = 'connected_wifi'::BLOB THEN struct_pack(a := ts_micros, b := seq, v := value) END) AS cw
  FROM device_cells GROUP BY row_key
), t AS (
  SELECT try(decode(row_key)) AS k, ob, onm, bp, sd, cw,
         try(decode(ob.v)) AS ob_t, try(decode(onm.v)) AS on_t, try(decode(bp.v)) AS bp_t,
         try(decode(sd.v)) AS sd_t, try(decode(cw.v)) AS cw_t
  FROM latest
), p AS (
  SELECT k, ob, onm, bp, sd, cw, ob_t, on_t,
    CASE WHEN regexp_matches(bp_t, '^[+-]?[0-9]+$') THEN try_cast(bp_t AS BIGINT) END AS bp_v,
    CASE WHEN regexp_matches(sd_t, '^[+-]?[0-9]+$') THEN try_cast(sd_t AS BIGINT) END AS sd_v,
    CASE WHEN cw_t = '1' THEN true WHEN cw_t = '0' THEN false END AS cw_v
  FROM t WHERE k IS NOT NULL
)
SELECT k AS row_key, ob_t AS os_build, on_t AS os_name, bp_v AS battery_pct, sd_v AS signal_dbm,
       cw_v AS connected_wifi,
       list_filter([
         CASE WHEN ob IS NOT NULL AND ob_t IS NULL THEN 'os_build' END,
         CASE WHEN onm IS NOT NULL AND on_t IS NULL THEN 'os_name' END,
         CASE WHEN bp IS NOT NULL AND bp_v IS NULL THEN 'battery_pct' END,
         CASE WHEN sd IS NOT NULL AND sd_v IS NULL THEN 'signal_dbm' END,
         CASE WHEN cw IS NOT NULL AND cw_v IS NULL THEN 'connected_wifi' END], lambda x: x IS NOT NULL) AS bad
FROM p
"""


CELLS_SNAPSHOT_TO_TABLE_SQL = f"""
SELECT field1, field2, field3
FROM ({CELLS_TO_ROWS_FLAGGED_SQL})
WHERE CASE WHEN field1 IS NULL OR len(bad) > 0 THEN error('bad record row') ELSE true END
"""


def column_drift(table: DataFrame, stored: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key and column whose value in ``table`` is not the one in
    ``stored``, both with one row per key: ``missing`` (only the table has a value),
    ``left_over`` (only the other has) or ``changed``."""
    theirs = stored.select(F.col(key).alias("_key"), F.struct(*columns).alias("_stored"))
    pairs = table.join(theirs, table[key] == theirs["_key"], "full")
    drift = [F.struct(F.lit(c).alias("column_name"), F.when(table[c].eqNullSafe(F.col("_stored")[c]), None).when(
        F.col("_stored")[c].isNull(), "missing").when(table[c].isNull(), "left_over").otherwise("changed").alias("drift"))
        for c in columns]
    return pairs.select(F.coalesce(table[key], "_key").alias(key), F.explode(F.array(*drift)).alias("_found")).select(
        key, "_found.*").where("drift is not null")


#: Rows changed before this time were exported to the cell table.
EXPORTED_BEFORE = "2026-11-01 00:00:00+00:00"


def export_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the account rows of an earlier day to a cell table, and list every
    column of today's accounts whose stored cell no longer matches. Rows without a
    key or a time are written to a quarantine folder."""
    rows = read_table(spark, folder, "export_rows")
    usable = F.coalesce(key_is_usable("row_key"), F.lit(False)) & F.col("updated_at").isNotNull()
    rows.filter(~usable).write.parquet(run_dir(spark, "drift-quarantine"))
    values = ["field2", "field3", "tier"]
    newest = F.max(F.struct("updated_at", *values)).alias("row")
    accounts = rows.filter(usable).groupBy("row_key").agg(newest).select("row_key", "row.*")

    # Rows of one key and time are told apart by their values.
    same_time = Window.partitionBy("row_key", "updated_at").orderBy(*values)
    exported = rows.filter(usable & (F.col("updated_at") < F.lit(EXPORTED_BEFORE).cast("timestamp"))).distinct().withColumn(
        "tie", F.row_number().over(same_time))
    path = run_dir(spark, "drift_cells")
    cells = rows_to_cells(exported, ts_micros=F.unix_micros("updated_at"), seq=F.col("tie"))
    write_cells(cells.where(F.col("qualifier") != F.encode(F.lit("tie"), "UTF-8")), path, write_id="accounts")
    stored = cells_to_rows_optional(scan_cells(spark, path), {c: ACCOUNT_COLUMNS[c] for c in values}, skip_bad_keys=False)
    return column_drift(accounts, stored, "row_key", values)


EXPORT_DRIFT_REPORT_SQL = """
WITH r AS (SELECT *, updated_at < TIMESTAMPTZ '2026-11-01 00:00:00+00' AS old FROM export_rows
           WHERE row_key <> '' AND updated_at IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY updated_at, field2 NULLS FIRST, field3 NULLS FIRST,
                                   encode(tier) NULLS FIRST) AS place FROM r),
k AS (SELECT row_key,
        arg_max(struct_pack(v := field2), place).v AS a1, arg_max(field2, place) FILTER (WHERE old) AS b1,
        arg_max(struct_pack(v := field3), place).v AS a2, arg_max(field3, place) FILTER (WHERE old) AS b2,
        arg_max(struct_pack(v := tier), place).v AS a3, arg_max(tier, place) FILTER (WHERE old) AS b3
      FROM n GROUP BY row_key),
c AS (SELECT row_key, 'field2' AS column_name, a1 IS NULL AS no_a, b1 IS NULL AS no_b, a1 = b1 AS same FROM k
      UNION ALL SELECT row_key, 'field3', a2 IS NULL, b2 IS NULL, a2 = b2 FROM k
      UNION ALL SELECT row_key, 'tier', a3 IS NULL, b3 IS NULL, a3 = b3 FROM k)
SELECT row_key, column_name, CASE WHEN no_b THEN 'missing' WHEN no_a THEN 'left_over' ELSE 'changed' END AS drift
FROM c WHERE NOT (no_a AND no_b) AND same IS NOT true
"""
