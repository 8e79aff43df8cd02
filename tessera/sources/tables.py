"""Typed catalog tables stored as Parquet.

Table names are bound identifiers: they go through ``IDENTIFIER(...)`` or
``spark.table`` and are never spliced into SQL text, so a name cannot run
other statements. Query values are bound with named parameters.

Required columns: Parquet tables accept ``NOT NULL`` and then ignore it, so
the required column names are kept in a table property and every writer in
this module checks them inside the written projection; a NULL fails the
write before anything is committed.

Replacing a table writes the new rows to a new folder and only then points
the table at it, so a failed write leaves the earlier rows readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import names_where
from tessera.workspace import quote_path, run_dir, work_root

REQUIRED_PROPERTY = "tessera.required"


def quote_ident(name: str) -> str:
    """Quote a possibly qualified table name part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def inline_source(spark: SparkSession, rows, schema) -> DataFrame:
    """A small bounded table from literal rows."""
    return spark.createDataFrame(rows, schema)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_create(spark: SparkSession, name: str, schema: T.StructType,
                 required=(), location: str | None = None, partition_by=()) -> str:
    """Create an empty Parquet table; an error if it already exists.

    ``required`` names columns that may never hold NULL; ``partition_by``
    names partition columns, which must come last in ``schema``.
    """
    required = list(required)
    missing = [c for c in required if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"required columns {missing} are not in the schema")
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    location = location or run_dir(spark, "table")
    props = ""
    if required:
        props = f" TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{','.join(required)}')"
    parts = ""
    if partition_by:
        parts = " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
    spark.sql(f"CREATE TABLE {quote_ident(name)} ({cols}) USING parquet{parts} "
              f"LOCATION {quote_path(location)}{props}")
    return name


def required_columns(spark: SparkSession, name: str) -> list[str]:
    """The required columns recorded on a table."""
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()}
    value = props.get(REQUIRED_PROPERTY, "")
    return [c for c in value.split(",") if c]


def missing_required(required) -> Column:
    """An array of the required column names that are NULL in a row, in the
    given order; empty for a valid row."""
    return names_where([(c, F.col(c).isNull()) for c in required])


def enforce_required(df: DataFrame, required) -> DataFrame:
    """Fail the job on the first row with a NULL required column.

    A filter rather than a projected column, so it runs even if a later step
    prunes columns.
    """
    required = list(required)
    if not required:
        return df
    missing = missing_required(required)
    return df.filter(
        F.when(F.size(missing) == 0, F.lit(True))
        .otherwise(F.raise_error(F.concat(F.lit("NULL in required column(s): "),
                                          F.array_join(missing, ", "))).cast("boolean")))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a table; an error when it does not exist."""
    return spark.table(quote_ident(name))


def query_source(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """The result of a SQL query with bound named parameters (``:name``).

    ``tables`` maps names used in the query as ``{name}`` to DataFrames; the
    session's own views stay as they are.
    """
    return spark.sql(sql, args=args or {}, **tables)


def conform_to_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The columns of ``df`` in the table's order and types."""
    target = spark.table(quote_ident(name)).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def table_append(df: DataFrame, name: str, schema: T.StructType | None = None,
                 required=()) -> str:
    """Append rows by column name, creating the table when absent; keeps
    duplicates and checks the table's required columns."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        table_create(spark, name, schema or df.schema, required=required)
    rows = enforce_required(conform_to_table(spark, df, name), required_columns(spark, name))
    rows.write.insertInto(quote_ident(name))
    return name


def table_replace(df: DataFrame, name: str, schema: T.StructType | None = None,
                  required=()) -> str:
    """Replace all rows of a table with ``df``, creating it when absent.

    The rows are written to a new folder first and the table is pointed at
    it only after the write has succeeded, so readers see either all the old
    rows or all the new ones. Assumes one writer at a time.
    """
    spark = df.sparkSession
    staged = run_dir(spark, "table")
    if not table_exists(spark, name):
        schema = schema or df.schema
        checked = enforce_required(
            df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]),
            required)
        checked.write.mode("errorifexists").parquet(staged)
        table_create(spark, name, schema, required=required, location=staged)
        return name
    rows = enforce_required(conform_to_table(spark, df, name), required_columns(spark, name))
    rows.write.mode("errorifexists").parquet(staged)
    spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {quote_path(staged)}")
    spark.sql(f"REFRESH TABLE {quote_ident(name)}")
    return name


def column_set_default(spark: SparkSession, name: str, column: str, value_sql: str) -> None:
    """Set the default that later inserts get for ``column``; rows already
    stored keep their values. ``value_sql`` is a SQL literal such as ``100``."""
    spark.sql(f"ALTER TABLE {quote_ident(name)} ALTER COLUMN {quote_ident(column)} "
              f"SET DEFAULT {value_sql}")


def insert_with_defaults(df: DataFrame, name: str, asks_default: dict[str, str]) -> None:
    """Insert rows by column name where some rows ask for a column default.

    ``asks_default`` maps a table column to a boolean column of ``df``; where
    it is true the row stores the table's current default for that column
    (NULL when none is set), exactly as ``INSERT ... VALUES (DEFAULT)``
    would; other rows store their own value, NULL included. A table column
    missing from ``df`` gets its default in every row, as when an insert
    omits it. The defaults are read from the table once and all rows go in
    with one append, so the insert is all-or-nothing. The markers are not
    stored.
    """
    spark = df.sparkSession
    target = spark.table(quote_ident(name)).schema
    cols = []
    for f in target.fields:
        default_sql = f.metadata.get("CURRENT_DEFAULT")
        default = F.expr(default_sql) if default_sql is not None else F.lit(None)
        if f.name not in df.columns:
            value = default
        elif f.name in asks_default:
            value = F.when(F.coalesce(F.col(asks_default[f.name]), F.lit(False)), default) \
                .otherwise(F.col(f.name))
        else:
            value = F.col(f.name)
        cols.append(value.cast(f.dataType).alias(f.name))
    rows = enforce_required(df.select(*cols), required_columns(spark, name))
    rows.write.insertInto(quote_ident(name))


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def open_to_folders(spark: SparkSession, name: str) -> str:
    """Let a table without partitions also hold the files in folders below its
    own, and return that folder. Writers that may repeat a write give each write
    a folder, which the repetition replaces."""
    if any(c.isPartition for c in spark.catalog.listColumns(quote_ident(name))):
        raise ValueError(f"table {name} is partitioned")
    spark.sql(f"ALTER TABLE {quote_ident(name)} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    spark.catalog.refreshTable(quote_ident(name))
    return table_location(spark, name)


def _sql_value(v) -> str:
    if v is None:
        raise ValueError("a partition value may not be NULL")
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def overwrite_partitions(df: DataFrame, name: str, partition_by: list[str],
                         values: list[dict] | None = None) -> None:
    """Replace exactly the partitions of table ``name`` that ``df`` has rows
    for, leaving all other partitions as they are.

    Written by path with dynamic partition overwrite (``insertInto`` would
    ignore a per-write overwrite mode and replace every partition). The
    catalog then registers the written partitions: those in ``values`` (a
    list of ``{column: value}``) in one statement, so the cost does not grow with
    the table, or all partitions found on disk when ``values`` is not given.
    """
    spark = df.sparkSession
    columns = spark.table(quote_ident(name)).columns
    (df.select(*columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(table_location(spark, name)))
    if values is None:
        spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")
    else:
        specs = ["PARTITION (" + ", ".join(f"{quote_ident(k)} = {_sql_value(v)}" for k, v in spec.items()) + ")"
                 for spec in values]
        if specs:
            spark.sql(f"ALTER TABLE {quote_ident(name)} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.sql(f"REFRESH TABLE {quote_ident(name)}")


def merge_partitions(spark: SparkSession, updates: DataFrame, table: str, schema: T.StructType,
                     part: str, combine) -> None:
    """Upsert a micro-batch into a table partitioned by ``part``, rewriting
    only the partitions the batch touches (dynamic partition overwrite).

    ``combine(stored, updates)`` turns the touched partitions' stored rows
    and the updates into their new contents. The result is checkpointed before
    the overwrite, so the table is never read and replaced by the same plan;
    re-running a batch gives the same partitions, so replays are harmless.
    """
    work_root(spark)
    if not spark.catalog.tableExists(table):
        table_create(spark, table, schema, partition_by=[part])
    current = table_scan(spark, table)
    updates = updates.select(*current.columns).persist()
    # The touched partition values, one per bucket or day of the batch: as
    # literals, they keep the scan from reading any other partition.
    values = [r[0] for r in updates.select(part).distinct().collect()]
    touched = current.filter(F.col(part).isin(values))
    merged = combine(touched, updates).select(*current.columns).checkpoint()
    updates.unpersist()
    overwrite_partitions(merged, table, [part], [{part: v} for v in values])


def replace_by_key(keys: list[str]):
    """A ``combine`` for ``merge_partitions`` where each update holds the
    complete new value of its group: stored rows of updated groups are
    dropped (keys matched NULL-safely, so a NULL key is its own group)."""
    def combine(stored: DataFrame, updates: DataFrame) -> DataFrame:
        same = None
        for k in keys:
            cond = stored[k].eqNullSafe(updates[k])
            same = cond if same is None else same & cond
        return stored.join(updates, same, "left_anti").unionByName(updates)
    return combine
