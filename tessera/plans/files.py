"""CSV file jobs: read a header CSV as text, copy its positive rows to a new
CSV folder, load it into a typed table, and conform text tables to a
declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.schema import parse_schema
from tessera.operators.conform import conform, filter_positive
from tessera.sources.csv import csv_line_scan, csv_scan, csv_sink
from tessera.sources.tables import table_append, table_scan
from tessera.workspace import read_table, run_dir

# The declared schema of station records, in the warehouse's text notation.
RECORD_SCHEMA_TEXT = ("record_id:BIGINT, station:STRING, column_name:DOUBLE, "
                      "recorded_at:TIMESTAMP, note:STRING")

RECORD_COLUMNS = ["record_id", "station", "column_name", "recorded_at", "note"]


def csv_positive_copy_job(spark: SparkSession, source: str, target: str,
                          column: str = "column_name") -> DataFrame:
    """Copy the rows of the header CSV at ``source`` whose ``column`` is a
    number above zero into a new CSV folder ``target`` (an error if it
    exists), and return the copy read back as text."""
    kept = filter_positive(csv_scan(spark, source), column)
    csv_sink(kept, target)
    return csv_scan(spark, target)


def csv_load_typed_job(spark: SparkSession, source: str, table: str, quarantine: str,
                       declared=RECORD_SCHEMA_TEXT, column: str = "column_name") -> DataFrame:
    """Load the positive rows of the header CSV at ``source`` into the typed
    table ``table`` (created when absent). Rows with a value that does not
    cast go to ``quarantine`` with the failing column names instead."""
    schema = parse_schema(declared)
    rows = conform(filter_positive(csv_scan(spark, source), column), schema, "bad_columns").persist()
    rows.filter(F.size("bad_columns") > 0).write.mode("errorifexists").parquet(quarantine)
    table_append(rows.filter(F.size("bad_columns") == 0).drop("bad_columns"), table, schema=schema)
    rows.unpersist()
    return table_scan(spark, table)


def csv_load_with_rejects_job(spark: SparkSession, source: str, table: str, rejects: str,
                              declared=RECORD_SCHEMA_TEXT, key: str = "record_id") -> DataFrame:
    """Load the CSV file at ``source`` into the typed table ``table`` (created when
    absent), and write every record with a value that does not cast to the new
    folder ``rejects``: the line it begins on, the text of its ``key`` and the
    columns at fault, so that its sender can mend it. Returns the rejects.

    The file is read in pieces and may be larger than a worker's memory."""
    schema = parse_schema(declared)
    rows = conform(csv_line_scan(spark, source).withColumn("_key", F.col(key)), schema, "bad_columns",
                   keep=["line_no", "_key"]).persist()
    fits = F.size("bad_columns") == 0
    rows.filter(~fits).select("line_no", F.col("_key").alias(key), "bad_columns").write.parquet(rejects)
    table_append(rows.filter(fits).select(*schema.fieldNames()), table, schema=schema)
    rows.unpersist()
    return spark.read.parquet(rejects)


def csv_header_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write csv_records as a new folder of CSV parts with header lines and
    read it back as text; NULL and the empty string stay distinct."""
    target = run_dir(spark, "csv_records_copy")
    csv_sink(read_table(spark, folder, "csv_records"), target)
    return csv_scan(spark, target)


CSV_RECORDS_SQL = "SELECT * FROM csv_records"


def schema_conform_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Conform csv_records to the declared record schema, flagging values
    that do not cast."""
    return conform(read_table(spark, folder, "csv_records"), RECORD_SCHEMA_TEXT)


_DEC = r"'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"
_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"

CONFORMED_RECORDS_SQL = rf"""
WITH c AS (
  SELECT *,
    CASE WHEN regexp_matches(record_id, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(record_id, ' ') AS BIGINT) END AS rid,
    CASE WHEN regexp_matches(column_name, {_DEC}) THEN try_cast(trim(column_name, ' ') AS DOUBLE)
         WHEN regexp_matches(column_name, '^ *\+?Infinity *$') THEN 'Infinity'::DOUBLE
         WHEN regexp_matches(column_name, '^ *-Infinity *$') THEN '-Infinity'::DOUBLE
         WHEN regexp_matches(column_name, '^ *[+-]?NaN *$') THEN 'NaN'::DOUBLE END AS cn,
    CASE WHEN regexp_matches(recorded_at, {_TS})
         THEN try_strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS ts
  FROM csv_records
)
SELECT rid AS record_id, station, cn AS column_name, ts AS recorded_at, note,
  list_filter([CASE WHEN record_id IS NOT NULL AND rid IS NULL THEN 'record_id' END,
               CASE WHEN column_name IS NOT NULL AND cn IS NULL THEN 'column_name' END,
               CASE WHEN recorded_at IS NOT NULL AND ts IS NULL THEN 'recorded_at' END],
              lambda x: x IS NOT NULL) AS bad_columns
FROM c
"""

POSITIVE_RECORDS_SQL = rf"""
SELECT * FROM csv_records
WHERE CASE WHEN regexp_matches(column_name, {_DEC}) THEN try_cast(trim(column_name, ' ') AS DOUBLE) > 0
           WHEN regexp_matches(column_name, '^ *\+?Infinity *$') THEN true
           ELSE false END
"""

LOADED_RECORDS_SQL = rf"""
SELECT record_id, station, column_name, recorded_at, note FROM ({CONFORMED_RECORDS_SQL})
WHERE len(bad_columns) = 0 AND column_name > 0 AND NOT isnan(column_name)
"""
