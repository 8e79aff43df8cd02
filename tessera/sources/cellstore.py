"""The cell table: a versioned wide-column table stored as Parquet.

One row per cell version::

    row_key BINARY, family STRING, qualifier BINARY,
    ts_micros BIGINT, seq BIGINT, value BINARY

A missing cell is a missing row and an empty value is a real value. Writes
only append; reads resolve versions (``tessera.functions.versions``), so a
replayed write is harmless: rows equal in all six columns are one version.

On disk a table is a folder partitioned by ``write_id`` (one batch write or
one streaming micro-batch) and ``family``. Files are range-partitioned and
sorted by key, so Parquet min/max statistics let key-range scans skip row
groups, and ``family`` filters prune whole folders. A write with a
``write_id`` that already exists replaces exactly that write's files, which
makes retried and replayed batches idempotent.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.versions import CELL_COLUMNS

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.BinaryType(), False),
    T.StructField("ts_micros", T.LongType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("value", T.BinaryType(), False),
])

_STORED_SCHEMA = T.StructType(
    [f for f in CELL_SCHEMA.fields if f.name != "family"]
    + [T.StructField("write_id", T.StringType(), True),
       T.StructField("family", T.StringType(), True)]
)


def now_micros() -> int:
    """One wall-clock timestamp for a whole write, taken on the driver."""
    return time.time_ns() // 1000


def as_cells(df: DataFrame) -> DataFrame:
    """Project to the six cell columns with their exact types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CELL_SCHEMA.fields])


def write_cells(cells: DataFrame, path: str, write_id: str, partitions: int | None = None) -> str:
    """Append cell versions to the table at ``path`` under ``write_id``.

    Callers leave out rows with an empty or NULL key. Re-running the same
    ``write_id`` replaces everything that write stored, so a retried job or a
    replayed micro-batch never duplicates or leaves data. Files hold one
    family each, sorted by key.
    """
    cells = as_cells(cells)
    key_order = ["row_key", "family", "qualifier", "ts_micros", "seq"]
    if partitions:
        laid_out = cells.repartitionByRange(partitions, *key_order)
    else:
        laid_out = cells.repartitionByRange(*key_order)
    (laid_out.sortWithinPartitions("family", *key_order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("family")
        .parquet(f"{path}/write_id={quote(write_id, safe='')}"))
    return write_id


def scan_cells(spark: SparkSession, path: str) -> DataFrame:
    """Every stored cell version of the table at ``path`` (duplicates kept)."""
    return (spark.read.schema(_STORED_SCHEMA)
            .option("basePath", path)
            .parquet(path)
            .select(*CELL_COLUMNS))


def empty_cells(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CELL_SCHEMA)
