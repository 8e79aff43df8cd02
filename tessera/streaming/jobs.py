"""Structured Streaming jobs over message topics and table streams.

Every job reads a source as a stream, processes it in micro-batches with a
checkpoint, and writes through an idempotent sink (``streaming.sinks``), so
the result does not depend on batch sizes, on stopping and restarting from
the checkpoint, or on a batch being replayed. By default a job drains what
is available and returns its sink read back as a DataFrame; with ``every``
(a processing-time interval such as ``"1 minute"``) it keeps running and
returns the started ``StreamingQuery``.

Redelivered messages: cell writers need no state, because a redelivered
message writes the same version again. Jobs that count or append rows drop
repeated ``message_id`` values with streaming de-duplication state.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.versions import utc_day
from tessera.operators.cells import newest_cells
from tessera.operators.kv import kv_get
from tessera.operators.messages import READING_FIELDS, parse_messages, rules_of
from tessera.operators.sentiment import sentiment
from tessera.plans.lines import load_lines, newest_line_values
from tessera.sources.cellstore import empty_cells, scan_cells, write_cells
from tessera.sources.tables import (
    conform_to_table,
    merge_partitions,
    missing_required,
    open_to_folders,
    quote_ident,
    replace_by_key,
    required_columns,
    table_create,
    table_scan,
)
from tessera.sources.topics import topic_stream
from tessera.streaming.sinks import read_batches, run_stream, write_batch
from tessera.workspace import is_directory, work_root

LINE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

READING_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("ordering_key", T.StringType())])

READING_TABLE_SCHEMA = T.StructType([
    T.StructField("field1", T.StringType()),
    T.StructField("field2", T.LongType()),
    T.StructField("field3", T.DoubleType()),
])


@dataclass
class StreamPaths:
    """Where one stream job keeps its output, quarantine and checkpoint."""

    root: str

    @property
    def output(self) -> str:
        return self.root + "/output"

    @property
    def quarantine(self) -> str:
        return self.root + "/quarantine"

    @property
    def checkpoint(self) -> str:
        return self.root + "/checkpoint"


def _write_id(batch_id: int) -> str:
    return f"stream-{batch_id:012d}"


def _written_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cells a stream has written; none when its topic held no message."""
    return scan_cells(spark, path) if is_directory(spark, path) else empty_cells(spark)


# --- lines to cells -------------------------------------------------------------------

def lines_to_cells_stream(spark: SparkSession, topic: str, paths: StreamPaths,
                          max_files_per_trigger: int | None = None,
                          every: str | None = None):
    """Write ``row_key,value`` line messages as ``cf1:column1`` versions,
    one cell write per micro-batch (replays overwrite their own write),
    quarantine invalid lines, then read each key's newest value."""
    stream = topic_stream(spark, topic, LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_lines(batch, paths.output, write_id=_write_id(batch_id),
                   quarantine=paths.quarantine)

    query = run_stream(stream, handle, paths.checkpoint, every=every)
    if every:
        return query
    return newest_line_values(_written_cells(spark, paths.output))


# --- readings ---------------------------------------------------------------------------

def _parsed_readings(spark: SparkSession, topic: str, max_files: int | None) -> DataFrame:
    return parse_messages(topic_stream(spark, topic, READING_SCHEMA, max_files), READING_FIELDS)


def messages_to_table(spark: SparkSession, topic: str | DataFrame, table: str, schema: T.StructType,
                      paths: StreamPaths, max_files_per_trigger: int | None = None,
                      every: str | None = None):
    """Append every distinct message that fits ``schema`` to a typed table and
    quarantine the rest, those with a NULL in a required column included.

    The table is created when absent; otherwise it keeps its rows, and it stays
    open to batch appends. Repeated message ids are dropped by streaming
    de-duplication state. Each micro-batch has a folder of its own among the
    table's files, so a replayed batch replaces its earlier attempt.
    """
    if not spark.catalog.tableExists(table):
        table_create(spark, table, schema)
    folder = open_to_folders(spark, table)
    stream_name = hashlib.sha256(paths.checkpoint.encode()).hexdigest()[:16]
    missing = missing_required(required_columns(spark, table))
    parsed = parse_messages(topic_stream(spark, topic, LINE_SCHEMA, max_files_per_trigger), rules_of(schema))
    checked = parsed.dropDuplicates(["message_id"]).withColumn(
        "reason", F.coalesce("reason", F.when(F.size(missing) > 0, F.lit("null_required"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = conform_to_table(spark, batch.filter(F.col("reason").isNull()).select(*schema.fieldNames()), table)
        rows.write.mode("overwrite").parquet(f"{folder}/stream-{stream_name}-{batch_id:012d}")
        write_batch(batch.filter(F.col("reason").isNotNull())
                    .select("message_id", "publish_time", "data", "reason"),
                    paths.quarantine, batch_id)
        batch.unpersist()
        spark.catalog.refreshTable(quote_ident(table))

    query = run_stream(checked, handle, paths.checkpoint, every=every)
    return query if every else table_scan(spark, table)


def readings_to_table(spark: SparkSession, topic: str | DataFrame, table: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None,
                      every: str | None = None):
    """Append the three declared fields of every distinct valid reading to a
    typed table."""
    return messages_to_table(spark, topic, table, READING_TABLE_SCHEMA, paths, max_files_per_trigger, every)


WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("field1", T.StringType()),
    T.StructField("messages", T.LongType()),
    T.StructField("field3_min", T.DoubleType()),
    T.StructField("field3_max", T.DoubleType()),
    T.StructField("field3_avg", T.DoubleType()),
    T.StructField("window_day", T.DateType()),
])


def readings_windowed_counts(spark: SparkSession, topic: str, table: str, paths: StreamPaths,
                             max_files_per_trigger: int | None = None,
                             every: str | None = None):
    """Distinct valid readings per sensor in fixed one-hour windows of
    publish time, with min, max and mean of field3.

    No watermark: a message is never dropped for arriving late. The stream
    runs in update mode: each micro-batch carries the full new totals of the
    windows it changed, and ``merge_partitions`` writes them into the result
    table, rewriting only the UTC days those windows fall on.
    """
    work_root(spark)
    valid = (_parsed_readings(spark, topic, max_files_per_trigger)
             .dropDuplicates(["message_id"])
             .filter(F.col("reason").isNull()))
    counts = valid.groupBy(F.window("publish_time", "1 hour"), "field1").agg(
        F.count(F.lit(1)).alias("messages"), F.min("field3").alias("field3_min"),
        F.max("field3").alias("field3_max"), F.avg("field3").alias("field3_avg"))
    result = counts.select(F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "field1", "messages",
                           "field3_min", "field3_max", "field3_avg",
                           utc_day(F.unix_micros(F.col("window.start"))).alias("window_day"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, batch, table, WINDOW_COUNT_SCHEMA, "window_day",
                         replace_by_key(["window_start", "field1"]))

    query = run_stream(result, handle, paths.checkpoint, output_mode="update", every=every)
    if every:
        return query
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], WINDOW_COUNT_SCHEMA).drop("window_day")
    return table_scan(spark, table).drop("window_day")


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Per sensor, the reading with the greatest (publish_time, message_id);
    a ``sensor_bucket`` column, when present, is carried along."""
    extra = ["sensor_bucket"] if "sensor_bucket" in readings.columns else []
    newest = F.max(F.struct("publish_time", "message_id", "field2", "field3")).alias("r")
    return (readings.groupBy("field1", *extra).agg(newest)
            .select("field1", "r.field2", "r.field3", "r.publish_time", "r.message_id", *extra))


# The latest-reading table is partitioned into this many sensor buckets; a
# micro-batch rewrites only the buckets of the sensors it carries.
SENSOR_BUCKETS = 256

LATEST_SCHEMA = T.StructType([
    T.StructField("field1", T.StringType()),
    T.StructField("field2", T.LongType()),
    T.StructField("field3", T.DoubleType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("sensor_bucket", T.IntegerType()),
])


def readings_latest_per_sensor(spark: SparkSession, topic: str, table: str, paths: StreamPaths,
                               max_files_per_trigger: int | None = None,
                               every: str | None = None):
    """Keep ``table`` holding the latest valid reading of each sensor.

    Each micro-batch's newest reading per sensor is merged into the table by
    keeping, per sensor, the greater ``(publish_time, message_id)``; the
    merge is idempotent, so replays, restarts and late messages cannot move
    a sensor backwards. The table is partitioned into sensor buckets and a
    batch rewrites only the buckets of the sensors it carries.
    """
    work_root(spark)
    valid = (_parsed_readings(spark, topic, max_files_per_trigger)
             .filter(F.col("reason").isNull() & F.col("field1").isNotNull()))

    def keep_newest(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return latest_per_sensor(stored.unionByName(updates))

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = latest_per_sensor(batch).withColumn(
            "sensor_bucket", F.pmod(F.xxhash64("field1"), F.lit(SENSOR_BUCKETS)).cast("int"))
        merge_partitions(spark, updates, table, LATEST_SCHEMA, "sensor_bucket", keep_newest)

    query = run_stream(valid, handle, paths.checkpoint, every=every)
    if every:
        return query
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], LATEST_SCHEMA).drop("sensor_bucket")
    return table_scan(spark, table).drop("sensor_bucket")


def readings_to_cells(spark: SparkSession, topic: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None,
                      every: str | None = None):
    """Write every valid reading with a sensor name as ``cf:field2`` and
    ``cf:field3`` versions under the sensor's key, then read each sensor's
    newest version per field as text."""
    valid = _parsed_readings(spark, topic, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = batch.filter(F.col("reason").isNull() & F.col("field1").isNotNull())
        fields = ok.select(
            F.encode("field1", "UTF-8").alias("row_key"), F.unix_micros("publish_time").alias("ts_micros"),
            F.col("message_id").alias("seq"),
            F.explode(F.array(
                F.struct(F.lit("field2").alias("q"), F.col("field2").cast("string").alias("t")),
                F.struct(F.lit("field3").alias("q"), F.col("field3").cast("string").alias("t")))).alias("f"))
        cells = fields.filter(F.col("f.t").isNotNull()).select(
            "row_key", F.lit("cf").alias("family"), F.encode("f.q", "UTF-8").alias("qualifier"),
            "ts_micros", "seq", F.encode("f.t", "UTF-8").alias("value"))
        write_cells(cells, paths.output, write_id=_write_id(batch_id))
        write_batch(batch.filter(F.col("reason").isNotNull() | F.col("field1").isNull())
                    .select("message_id", "publish_time", "data",
                            F.coalesce("reason", F.lit("null_sensor")).alias("reason")),
                    paths.quarantine, batch_id)
        batch.unpersist()

    query = run_stream(valid, handle, paths.checkpoint, every=every)
    if every:
        return query
    newest = newest_cells(_written_cells(spark, paths.output))
    return newest.select(F.col("row_key").cast("string").alias("row_key"),
                         F.col("qualifier").cast("string").alias("qualifier"),
                         "ts_micros", "seq", F.col("value").cast("string").alias("value"))


# --- lookups and scoring ------------------------------------------------------------------

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])


def cache_lookup_stream(spark: SparkSession, requests_path: str, store: DataFrame,
                        paths: StreamPaths, max_files_per_trigger: int | None = None,
                        every: str | None = None):
    """Look up a stream of requested keys in a fixed store (stream-static
    left join); misses give NULL. Output batches are idempotent."""
    requests = topic_stream(spark, requests_path, REQUEST_SCHEMA, max_files_per_trigger)
    looked_up = kv_get(requests.select("request_id", "key"), store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.output, batch_id)

    query = run_stream(looked_up, handle, paths.checkpoint, every=every)
    if every:
        return query
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("key", T.StringType()),
                           T.StructField("value", T.StringType()), T.StructField("hit", T.BooleanType())])
    return read_batches(spark, paths.output, schema)


REVIEW_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("posted_at", T.TimestampType()),
])


def review_sentiment_stream(spark: SparkSession, reviews_path: str, lexicon: DataFrame,
                            paths: StreamPaths, max_files_per_trigger: int | None = None,
                            every: str | None = None):
    """Score reviews as they arrive; each micro-batch's scores go to their
    own batch partition, so a restart or replay never writes a review twice."""
    reviews = topic_stream(spark, reviews_path, REVIEW_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(sentiment(batch, lexicon, "doc_id", "text"), paths.output, batch_id)

    query = run_stream(reviews, handle, paths.checkpoint, every=every)
    if every:
        return query
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType()),
                           T.StructField("magnitude", T.DoubleType())])
    return read_batches(spark, paths.output, schema)
