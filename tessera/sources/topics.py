"""Message topics kept as folders of Parquet files.

A topic folder holds messages ``(message_id, publish_time, data, ...)``;
publishing appends files and a stream reads new files as they arrive.
Spark's Kafka source yields the same shape (key, value, timestamp, offset),
so the jobs downstream of ``topic_stream`` work on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.workspace import is_directory

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("data", T.BinaryType(), True),
    T.StructField("ordering_key", T.StringType(), True),
])


def topic_stream(spark: SparkSession, path: str | DataFrame, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic as an unbounded stream.

    ``path`` is a folder of Parquet files, or one Parquet file, which is read
    as its folder filtered to that file name, or a streaming DataFrame that has
    the columns of ``schema``, such as ``from_kafka`` gives.
    """
    if isinstance(path, DataFrame):
        return path.select(*schema.fieldNames())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map rows of Spark's Kafka source (``key, value, topic, partition,
    offset, timestamp``) to the topic message shape used here. The message id
    is the offset within its partition, made unique across partitions by
    placing the partition number in the top 16 bits; ``ordering_key`` is the
    Kafka key as text. Works on streaming and batch reads alike."""
    return df.select(
        ((F.col("partition").cast("long") * F.lit(1 << 47)) + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("data"),
        F.col("key").cast("string").alias("ordering_key"),
    )


def topic_batch(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read everything published to a topic so far as a bounded table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def json_payload(df: DataFrame, columns: list[str]) -> Column:
    """A JSON object of ``columns``: NULLs written as JSON null (never
    omitted), numbers and booleans as JSON values, timestamps as ISO-8601
    text with microseconds and a UTC offset."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false",
         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def topic_publish(df: DataFrame, path: str, id_column: str, columns: list[str] | None = None,
                  publish_time: Column | None = None) -> str:
    """Publish every row of ``df`` as one JSON message to the topic folder.

    ``message_id`` is taken from ``id_column``; ``publish_time`` defaults to
    the time of the write. Files are appended, so a stream reading the folder
    picks them up.
    """
    columns = columns or df.columns
    messages = df.select(
        F.col(id_column).cast("long").alias("message_id"),
        (publish_time if publish_time is not None else F.current_timestamp()).alias("publish_time"),
        F.encode(json_payload(df, columns), "UTF-8").alias("data"),
        F.lit(None).cast("string").alias("ordering_key"),
    )
    messages.write.mode("append").parquet(path)
    return path
