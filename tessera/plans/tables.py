"""Typed-table jobs: create, load, append, replace, scan, query, defaults,
required columns, row functions and publishing rows to a topic.

Tables are created under unique names below the session's checkpoint
folder, so concurrent runs never collide.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.similar import groups_of_similar_names
from tessera.operators.udf import Chain, flat_map_rows, keep_columns, keep_rows, map_rows
from tessera.sources.tables import (
    column_set_default,
    insert_with_defaults,
    missing_required,
    query_source,
    table_append,
    table_create,
    table_exists,
    table_replace,
    table_scan,
)
from tessera.sources.topics import topic_batch, topic_publish
from tessera.workspace import read_table, run_dir, unique_table_name

# --- people: required columns -----------------------------------------------------------

PEOPLE_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("age", T.LongType()),
])
PEOPLE_REQUIRED = ["full_name", "age"]


def people_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table with required full_name and age, load the people rows
    that have both (repeats kept), quarantine the others with the names of
    their NULL columns, and return the table contents."""
    people = read_table(spark, folder, "people")
    table = unique_table_name("people")
    table_create(spark, table, PEOPLE_SCHEMA, required=PEOPLE_REQUIRED)
    checked = people.withColumn("missing", missing_required(PEOPLE_REQUIRED))
    checked.filter(F.size("missing") > 0).write.mode("errorifexists").parquet(
        run_dir(spark, "people_quarantine"))
    table_append(checked.filter(F.size("missing") == 0), table)
    return table_scan(spark, table)


PEOPLE_TABLE_LOAD_SQL = """
SELECT full_name, age FROM people WHERE full_name IS NOT NULL AND age IS NOT NULL
"""


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every people row with the list of its NULL required columns."""
    people = read_table(spark, folder, "people")
    return people.select("person_id", "full_name", "age",
                         missing_required(PEOPLE_REQUIRED).alias("missing"))


REQUIRED_COLUMNS_CHECK_SQL = """
SELECT person_id, full_name, age,
       list_filter([CASE WHEN full_name IS NULL THEN 'full_name' END,
                    CASE WHEN age IS NULL THEN 'age' END], lambda x: x IS NOT NULL) AS missing
FROM people
"""


def typed_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the people rows twice to a table created on first append."""
    people = read_table(spark, folder, "people")
    table = unique_table_name("people_log")
    table_append(people, table)
    table_append(people, table)
    return table_scan(spark, table)


TYPED_TABLE_APPEND_SQL = """
SELECT person_id, full_name, age FROM people UNION ALL SELECT person_id, full_name, age FROM people
"""

# --- arrivals: column defaults ----------------------------------------------------------

ARRIVALS_TABLE_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("warehouse", T.StringType()),
])

# The quantity stored when an insert asks for the default.
QUANTITY_DEFAULT = 100

# Arrivals before this instant are inserted before the default is set.
DEFAULT_SET_AT = "2026-11-01 00:00:00"


def arrivals_default_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Set quantity's default to 100, then insert every arrival; rows
    marked ``quantity_default`` store the default."""
    arrivals = read_table(spark, folder, "arrivals")
    table = unique_table_name("inventory")
    table_create(spark, table, ARRIVALS_TABLE_SCHEMA)
    column_set_default(spark, table, "quantity", str(QUANTITY_DEFAULT))
    insert_with_defaults(arrivals, table, {"quantity": "quantity_default"})
    return table_scan(spark, table)


ARRIVALS_DEFAULT_INSERT_SQL = """
SELECT arrival_id, product, CASE WHEN quantity_default THEN 100 ELSE quantity END AS quantity, warehouse
FROM arrivals
"""


def column_default_set(spark: SparkSession, folder: str) -> DataFrame:
    """Insert arrivals before 2026-11-01 UTC, then set the default, then
    insert the rest: rows asking for the default store NULL before the
    default exists and 100 after; earlier rows keep their values."""
    arrivals = read_table(spark, folder, "arrivals")
    cutoff = F.to_timestamp(F.lit(DEFAULT_SET_AT + "Z"), "yyyy-MM-dd HH:mm:ssX")
    early = F.coalesce(F.col("arrived_at") < cutoff, F.lit(False))
    table = unique_table_name("inventory")
    table_create(spark, table, ARRIVALS_TABLE_SCHEMA)
    insert_with_defaults(arrivals.filter(early), table, {"quantity": "quantity_default"})
    column_set_default(spark, table, "quantity", str(QUANTITY_DEFAULT))
    insert_with_defaults(arrivals.filter(~early), table, {"quantity": "quantity_default"})
    return table_scan(spark, table)


COLUMN_DEFAULT_SET_SQL = """
SELECT arrival_id, product,
       CASE WHEN quantity_default AND arrived_at < TIMESTAMPTZ '2026-11-01 00:00:00+00' THEN NULL
            WHEN quantity_default THEN 100 ELSE quantity END AS quantity,
       warehouse
FROM arrivals
"""


def stored_quantity(default: int = QUANTITY_DEFAULT):
    """The quantity an insert stores: the default when the row asks for it,
    else the given value (NULL kept)."""
    return F.when(F.coalesce(F.col("quantity_default"), F.lit(False)), F.lit(default)) \
        .otherwise(F.col("quantity")).cast("long")


def arrivals_quantity_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse (exact text, NULL its own group): arrivals, how many
    asked for the default, and the total stored quantity."""
    arrivals = read_table(spark, folder, "arrivals")
    return arrivals.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("quantity_default"), F.lit(1))).alias("defaulted"),
        F.sum(stored_quantity()).cast("long").alias("total_quantity"))


ARRIVALS_QUANTITY_BY_WAREHOUSE_SQL = """
SELECT warehouse, count(*) AS arrivals, count(*) FILTER (WHERE quantity_default) AS defaulted,
       sum(CASE WHEN quantity_default THEN 100 ELSE quantity END)::BIGINT AS total_quantity
FROM arrivals GROUP BY warehouse
"""


def typed_table_scan(spark: SparkSession, folder: str, name: str = "arrivals") -> DataFrame:
    """Every row and column of a catalog table that is read by its name, here a
    table over the Parquet file ``name``."""
    table = unique_table_name(name)
    spark.catalog.createTable(table, os.path.join(folder, f"{name}.parquet"), "parquet")
    return table_scan(spark, table)


TYPED_TABLE_SCAN_SQL = "SELECT * FROM arrivals"


def topic_rows_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every arrival as a JSON message to a new topic folder and read
    the messages back, with the arrival id taken from each message."""
    arrivals = read_table(spark, folder, "arrivals")
    topic = run_dir(spark, "arrivals_topic")
    topic_publish(arrivals, topic, id_column="arrival_id")
    messages = topic_batch(spark, topic)
    return messages.select(
        F.get_json_object(F.col("data").cast("string"), "$.arrival_id").cast("long").alias("arrival_id"),
        F.col("data").cast("string").alias("data"))


# --- export rows: replace, query, row functions, chains -------------------------------

def typed_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a table with all export rows, then replace it with the gold-tier
    rows by a staged write, and return its contents."""
    rows = read_table(spark, folder, "export_rows")
    table = unique_table_name("exports")
    table_replace(rows, table)
    table_replace(rows.filter(F.col("tier") == F.lit("gold")), table)
    return table_scan(spark, table)


GOLD_ROWS_SQL = "SELECT * FROM export_rows WHERE tier = 'gold'"


def sql_query_source(spark: SparkSession, folder: str) -> DataFrame:
    """Feed a SQL query with bound parameters into a later step: all export
    rows whose tier equals ``:tier`` (bound to 'gold')."""
    return query_source(
        spark,
        "SELECT * FROM {export_rows} WHERE tier = :tier",
        args={"tier": "gold"},
        export_rows=read_table(spark, folder, "export_rows"),
    )


def prefix_key(row: dict) -> tuple:
    """Example row function: ``row_key`` prefixed with ``x:``."""
    key = row["row_key"]
    return (None if key is None else "x:" + key, row["field2"], row["field3"])


def row_function_map(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a row function to every export row, one output row each."""
    rows = read_table(spark, folder, "export_rows")
    return map_rows(rows.select("row_key", "field2", "field3"), prefix_key,
                    "row_key string, field2 bigint, field3 double")


ROW_FUNCTION_MAP_SQL = "SELECT 'x:' || row_key AS row_key, field2, field3 FROM export_rows"


class _TaskResource:
    """Stands in for a client opened once per task (counts its uses)."""

    def __init__(self):
        self.calls = 0

    def render(self, value) -> str:
        self.calls += 1
        return str(value)


def columns_as_rows(row: dict, resource: _TaskResource):
    """Example expansion: one row per non-NULL column among field2 and tier."""
    key = row["row_key"]
    if key is None or key == "":
        return
    for name in ("field2", "tier"):
        value = row[name]
        if value is None or (isinstance(value, float) and math.isnan(value)):
            continue
        yield (key, name, resource.render(int(value)) if name == "field2" else value)


def row_function_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Expand every export row into one row per non-NULL field2/tier, with a
    resource built once per task."""
    rows = read_table(spark, folder, "export_rows")
    return flat_map_rows(rows.select("row_key", "field2", "tier"), columns_as_rows,
                         "row_key string, column_name string, value string", setup=_TaskResource)


ROW_FUNCTION_FLAT_MAP_SQL = """
SELECT row_key, 'field2' AS column_name, CAST(field2 AS VARCHAR) AS value FROM export_rows
WHERE row_key IS NOT NULL AND row_key <> '' AND field2 IS NOT NULL
UNION ALL
SELECT row_key, 'tier', tier FROM export_rows
WHERE row_key IS NOT NULL AND row_key <> '' AND tier IS NOT NULL
"""

def export_chain() -> Chain:
    """The three named steps of the export chain."""
    return Chain(
        ("valid_keys", keep_rows(lambda: F.col("row_key").isNotNull() & (F.col("row_key") != F.lit("")))),
        ("gold", keep_rows(lambda: F.col("tier") == F.lit("gold"))),
        ("project", keep_columns("row_key", "field2", "field3")),
    )


def chained_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Run the named chain valid_keys -> gold -> project over export rows."""
    return read_table(spark, folder, "export_rows").transform(export_chain())


CHAINED_TRANSFORMS_SQL = """
SELECT row_key, field2, field3 FROM export_rows
WHERE row_key IS NOT NULL AND row_key <> '' AND tier = 'gold'
"""


# --- merging changed rows -------------------------------------------------------------

def merge_newest(batch: DataFrame, table: str, key: str, order: list[str]) -> DataFrame:
    """Bring the typed table ``table``, created when absent, up to date from changed
    rows: of all rows with one ``key``, stored or new, the greatest by ``order``
    stays (NULL lowest), whole. Merging a batch again or in pieces changes nothing.

    The merged rows are written before the table is pointed at them, so readers see
    all of the merge or none. Returns the table with ``change``: ``updated`` or
    ``inserted`` for the batch's keys, ``kept`` for others.
    """
    spark = batch.sparkSession
    if not table_exists(spark, table):
        table_create(spark, table, batch.schema)
    stored = table_scan(spark, table)
    columns = [*order, *[c for c in stored.columns if c not in (key, *order)]]
    both = stored.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    merged = both.groupBy(key).agg(F.max(F.struct(*columns)).alias("_row"), F.bool_or("_new").alias("_new"),
                                   F.bool_and("_new").alias("_only_new"))
    change = F.when(F.col("_only_new"), "inserted").when(F.col("_new"), "updated").otherwise("kept")
    path = run_dir(spark, "merged")
    merged.select(key, "_row.*", change.alias("change")).select(*stored.columns, "change").write.parquet(path)
    result = spark.read.parquet(path)
    table_replace(result.drop("change"), table)
    return result


#: Export rows before this time are what the table already holds.
MERGE_FROM = "2026-11-01 00:00:00+00:00"


def typed_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later export rows into a table of the earlier ones. Rows without a
    key or a time are written to a quarantine folder."""
    rows = read_table(spark, folder, "export_rows")
    usable = F.col("row_key").isNotNull() & F.col("updated_at").isNotNull()
    rows.filter(~usable).write.parquet(run_dir(spark, "merge-quarantine"))
    early = F.col("updated_at") < F.lit(MERGE_FROM).cast("timestamp")
    table, order = unique_table_name("exports"), ["updated_at", "field2", "field3", "tier"]
    merge_newest(rows.filter(usable & early), table, "row_key", order)
    return merge_newest(rows.filter(usable & ~early), table, "row_key", order)


TYPED_TABLE_MERGE_SQL = """
WITH r AS (SELECT *, updated_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AS new FROM export_rows
           WHERE row_key IS NOT NULL AND updated_at IS NOT NULL)
SELECT row_key, field2, field3, tier, updated_at,
       CASE WHEN NOT bool_or(new) OVER k THEN 'kept' WHEN bool_and(new) OVER k THEN 'inserted' ELSE 'updated' END AS change
FROM r WINDOW k AS (PARTITION BY row_key)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY updated_at DESC, field2 DESC NULLS LAST,
                           field3 DESC NULLS LAST, encode(tier) DESC NULLS LAST) = 1
"""


def people_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """People of one age whose names differ by a typing error at most, in groups to
    review before they are merged. Case and outer spaces do not tell names apart."""
    people = read_table(spark, folder, "people").where("full_name is not null and age is not null").dropDuplicates(
        ["person_id"]).withColumn("name", F.lower(F.trim("full_name")))
    groups = groups_of_similar_names(people.where("name <> ''").select("person_id", "age", "name"), "person_id", "age", "name")
    return people.join(groups, "person_id").select("person_id", "group_id", "group_size", "full_name", "age")
