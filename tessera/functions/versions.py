"""Version order of cells and time bucketing of microsecond timestamps.

A cell version is newer when its ``ts_micros`` is greater, then its ``seq``,
then its value bytes (unsigned). Spark compares structs field by field and
BINARY as unsigned bytes, so ``max(struct(ts_micros, seq, value))`` is the
newest version. Rows equal in all six cell columns are the same version, so
picking a maximum never needs a de-duplication pass first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts_micros", "seq", "value"]
COLUMN_KEY = ["row_key", "family", "qualifier"]

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def version() -> Column:
    """The version of a cell row as a comparable struct."""
    return F.struct("ts_micros", "seq", "value")


def version_order() -> list[Column]:
    """Sort order newest first."""
    return [F.col("ts_micros").desc(), F.col("seq").desc(), F.col("value").desc()]


def newest(where: Column | None = None) -> Column:
    """Aggregate: the newest version struct, optionally among rows matching
    ``where`` (NULL when no row matches)."""
    v = version()
    return F.max(F.when(where, v) if where is not None else v)


def is_column(family: str, qualifier) -> Column:
    q = qualifier.encode("utf-8") if isinstance(qualifier, str) else bytes(qualifier)
    return (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(bytearray(q)))


def utc_day(micros) -> Column:
    """The UTC calendar date of a microsecond timestamp, independent of the
    session time zone."""
    m = F.col(micros) if isinstance(micros, str) else micros
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_floor(ts, unit_micros: int) -> Column:
    """A TIMESTAMP truncated to a whole UTC unit (hour, day) by arithmetic on
    epoch microseconds, so a non-UTC session time zone cannot shift it."""
    t = F.col(ts) if isinstance(ts, str) else ts
    m = F.unix_micros(t)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))
