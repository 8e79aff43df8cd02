"""Results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.workspace import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet below the session's shared checkpoint folder and
    read them back. Compressed columns take a fraction of the space of a
    checkpoint's rows, and a lost executor loses nothing."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
