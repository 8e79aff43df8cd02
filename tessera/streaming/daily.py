"""Streams into tables that stay small in files and memory for months.

A table of this kind holds every message once, in one folder per UTC day of its
publish time. A batch reads the days it has messages of, merges them and writes
each of these days to a new folder; the catalog then points the day there, which
readers see as one step. So a message delivered again is found in its own day,
however late it comes, no streaming state is kept, and the number of files
follows the data and not the batches.

Every row names the batch that wrote its day last. A batch that runs again after a
failure leaves out the days it has written before, so counts stay exact.

Each batch writes its days anew, so a stream should run every few minutes rather
than every second.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.versions import utc_day
from tessera.operators.messages import parse_messages, rules_of
from tessera.sources.tables import quote_ident, table_create, table_exists, table_scan
from tessera.sources.topics import topic_stream
from tessera.streaming.sinks import run_stream
from tessera.workspace import quote_path, remove_folder, run_dir

MESSAGE_FIELDS = [T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]
KEPT_FIELDS = [T.StructField("deliveries", T.LongType()), T.StructField("written_by", T.StringType()),
               T.StructField("day", T.DateType())]


class DailyTable:
    """A catalog table of messages by day, created when absent. ``fields`` are its
    columns beside the message's id and publish time."""

    def __init__(self, spark: SparkSession, name: str, fields: list[T.StructField]):
        self.spark, self.name = spark, name
        self.columns = [f.name for f in MESSAGE_FIELDS + fields]
        if not table_exists(spark, name):
            table_create(spark, name, T.StructType(MESSAGE_FIELDS + fields + KEPT_FIELDS), partition_by=["day"])
        # Folders that this run wrote, with their days that the table still reads.
        self._written: dict[str, set[str]] = {}
        self._replaced: list[str] = []

    def add(self, messages: DataFrame, writer: str) -> None:
        """Merge the batch ``messages`` that ``writer`` names into their days."""
        message = F.min(F.struct(*self.columns[1:])).alias("message")
        batch = messages.groupBy(utc_day(F.unix_micros("publish_time")).alias("day"), "message_id").agg(
            message, F.count("*").alias("deliveries")).persist()
        days = [r.day for r in batch.select("day").distinct().collect()]
        held = table_scan(self.spark, self.name).where(F.col("day").isin(days))
        done = [r.day for r in held.where(F.col("written_by") == writer).select("day").distinct().collect()]
        days = [d for d in days if d not in done]
        if days:
            merged = held.groupBy("day", "message_id").agg(message, F.sum("deliveries").alias("deliveries")).unionByName(
                batch).where(F.col("day").isin(days)).groupBy("day", "message_id").agg(
                F.min("message").alias("message"), F.sum("deliveries").alias("deliveries"))
            self._replace(merged.select("message_id", "message.*", "deliveries", F.lit(writer).alias("written_by"), "day"),
                          [str(d) for d in days])
        batch.unpersist()

    def _replace(self, rows: DataFrame, days: list[str]) -> None:
        folder = run_dir(self.spark, "days")
        (rows.hint("rebalance", "day").write.partitionBy("day")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder))
        table = quote_ident(self.name)
        known = {r[0].removeprefix("day=") for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        place = {day: f"(day = '{day}') {{}} {quote_path(f'{folder}/day={day}')}" for day in days}
        new = [f"PARTITION {place[day].format('LOCATION')}" for day in days if day not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
        for day in days:
            if day in known:
                self.spark.sql(f"ALTER TABLE {table} PARTITION {place[day].format('SET LOCATION')}")
        self.spark.catalog.refreshTable(table)
        self._forget(days)
        self._written[folder] = set(days)

    def _forget(self, days: list[str]) -> None:
        """Remove what this run wrote and the batch before replaced; what this batch
        replaced stays until the next, for queries that still read it."""
        for path in self._replaced:
            remove_folder(self.spark, path)
        self._replaced = []
        for folder, live in list(self._written.items()):
            gone = live.intersection(days)
            live -= gone
            self._replaced += [f"{folder}/day={day}" for day in gone] if live else [folder]
            if not live:
                del self._written[folder]


def ingest_daily(spark: SparkSession, topic: str | DataFrame, table: str, quarantine: str, schema: T.StructType,
                 checkpoint: str, max_files_per_trigger: int | None = None, every: str | None = None):
    """Add every distinct message of a topic that fits ``schema`` to ``table`` once,
    and each other one with its ``reason`` to the table ``quarantine``. Repeated
    message ids are copies. Without ``every`` the topic is drained and the daily
    balance returned, else the running query."""
    message = T.StructType([*MESSAGE_FIELDS, T.StructField("data", T.BinaryType())])
    parsed = parse_messages(topic_stream(spark, topic, message, max_files_per_trigger), rules_of(schema))
    loaded = DailyTable(spark, table, schema.fields)
    rejected = DailyTable(spark, quarantine, [message["data"], T.StructField("reason", T.StringType())])
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        writer = f"{stream}-{batch_id}"
        loaded.add(batch.where("reason is null"), writer)
        rejected.add(batch.where("reason is not null"), writer)
        batch.unpersist()

    query = run_stream(parsed, handle, checkpoint, every=every)
    return query if every else daily_balance(spark, table, quarantine)


def daily_balance(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """Per UTC day of publish time, the messages delivered, and how many of them
    were loaded, rejected or delivered again."""
    kept = table_scan(spark, table).select("day", "deliveries", F.lit(1).alias("loaded"), F.lit(0).alias("rejected"))
    set_aside = table_scan(spark, quarantine).select(
        "day", "deliveries", F.lit(0).alias("loaded"), F.lit(1).alias("rejected"))
    return kept.unionByName(set_aside).groupBy("day").agg(
        F.sum("deliveries").alias("delivered"), F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")
    ).withColumn("redelivered", F.col("delivered") - F.col("loaded") - F.col("rejected"))
