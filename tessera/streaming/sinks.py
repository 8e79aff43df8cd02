"""Idempotent micro-batch sinks for Structured Streaming.

``foreachBatch`` runs a batch function that may be retried or replayed
after a failure with the same batch id and the same rows (the checkpoint
restores source offsets and operator state). Every sink here writes each
batch under a folder named by that batch id with dynamic partition
overwrite, so a replay replaces its own earlier output instead of adding to
it; nothing is ever appended blindly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.workspace import is_directory

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing any
    earlier attempt of the same batch."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN)
     .parquet(path))


def read_batches(spark, path: str, schema) -> DataFrame:
    """All rows written by ``write_batch`` to ``path``, without the batch
    column; empty (with ``schema``) when no batch has been written yet."""
    stored = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(stored).parquet(path).drop(BATCH_COLUMN)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str, name: str | None = None, output_mode: str = "append",
               every: str | None = None) -> StreamingQuery:
    """Run ``stream`` through ``handle`` in micro-batches with a checkpoint.

    Without ``every`` the stream processes everything available now and this
    call waits until it is drained; with ``every`` (for example
    ``"1 minute"``) it keeps running on that processing-time trigger and the
    started query is returned at once. A restart with the same ``checkpoint``
    resumes after the last committed batch.
    """
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if not every:
        query.awaitTermination()
    return query
