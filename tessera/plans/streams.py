"""Streaming jobs over the input folder's tables, each read as a stream.

Every job keeps its checkpoint, output and quarantine in a new folder below
the session's checkpoint folder, drains the stream and returns the sink
read back. See ``tessera.streaming.jobs`` for the stream logic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.kv import kv_serve, kv_set
from tessera.streaming import jobs
from tessera.streaming.daily import ingest_daily
from tessera.workspace import read_table, run_dir, unique_table_name


def _topic(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(run_dir(spark, name))


def lines_to_cells_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream line messages into a cell table as cf1:column1 versions and
    read back each key's newest value."""
    return jobs.lines_to_cells_stream(spark, _topic(folder, "line_messages"), _paths(spark, "lines_stream"))


def readings_stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings into a typed table (field1, field2, field3), each
    distinct valid message once, and read the table back."""
    return jobs.readings_to_table(spark, _topic(folder, "reading_messages"), unique_table_name("readings"),
                                  _paths(spark, "readings_table_stream"))


def readings_long_run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings into a typed table by day, as a job that can run for months
    does, and balance what each day's deliveries became."""
    return ingest_daily(spark, _topic(folder, "reading_messages"), unique_table_name("readings_by_day"),
                        unique_table_name("rejected_readings"), jobs.READING_TABLE_SCHEMA,
                        _paths(spark, "readings_by_day").checkpoint)


def readings_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings per sensor and one-hour publish-time window, from the
    readings topic as a stream."""
    return jobs.readings_windowed_counts(spark, _topic(folder, "reading_messages"),
                                         unique_table_name("reading_windows"),
                                         _paths(spark, "readings_window_stream"))


def readings_latest_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """An upserted table of each sensor's latest valid reading, fed by the
    readings topic as a stream."""
    return jobs.readings_latest_per_sensor(spark, _topic(folder, "reading_messages"),
                                           unique_table_name("sensor_latest"),
                                           _paths(spark, "readings_latest_stream"))


def readings_stream_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stream valid readings into a cell table keyed by sensor and read each
    sensor's newest field2 and field3 versions."""
    return jobs.readings_to_cells(spark, _topic(folder, "reading_messages"), _paths(spark, "readings_cells_stream"))


def cache_lookup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the requested keys as a stream against the store built from
    the set log, written once as a table that stays where it is in every batch."""
    store = kv_serve(kv_set(read_table(spark, folder, "cache_sets")), unique_table_name("cache_store"))
    return jobs.cache_lookup_stream(spark, _topic(folder, "cache_requests"), store,
                                    _paths(spark, "cache_lookup_stream"))


def review_sentiment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score reviews with the lexicon as they arrive on a stream."""
    return jobs.review_sentiment_stream(spark, _topic(folder, "reviews"), read_table(spark, folder, "lexicon"),
                                        _paths(spark, "review_sentiment_stream"))
