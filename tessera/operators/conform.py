"""Conform text columns to a declared schema and keep numeric-positive rows.

``conform`` orders, names and casts the columns of an all-text table to a
declared schema (any notation of ``tessera.functions.schema``). Casts follow
exact text rules rather than Spark's lenient casts; a value that does not
cast becomes NULL and its column name is listed in ``bad_columns`` (schema
order). A NULL input is NULL and is not bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.schema import parse_schema
from tessera.functions.text import names_where, parse_double, parse_long, parse_timestamp_utc


def cast_text(text: Column, data_type: T.DataType, double_specials: str = "exact") -> Column:
    """Cast text to ``data_type`` by the exact rules; NULL when it does not
    cast. BIGINT: optional spaces and sign, ASCII digits, 64 bits. DOUBLE:
    optional spaces and sign, digits with optional point and exponent, or
    Infinity and NaN. TIMESTAMP: exactly ``yyyy-MM-dd HH:mm:ss`` as UTC."""
    name = data_type.typeName()
    if name == "string":
        return text
    if name == "long":
        return parse_long(text, spaces=True)
    if name == "double":
        return parse_double(text, specials=double_specials)
    if name == "timestamp":
        return parse_timestamp_utc(text)
    if name == "boolean":
        low = F.lower(F.trim(text))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if name == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    if name == "binary":
        return F.encode(text, "UTF-8")
    raise ValueError(f"no text cast to {data_type.simpleString()}")


def conform(df: DataFrame, declared, bad_column: str = "bad_columns",
            double_specials: str = "exact", keep=()) -> DataFrame:
    """The columns ``keep`` unchanged, the declared columns in declared order and
    types, and a list of the columns whose non-NULL text did not cast."""
    schema = parse_schema(declared)
    casts, flags = [], []
    for f in schema.fields:
        text = F.col(f.name).cast("string")
        value = cast_text(text, f.dataType, double_specials)
        casts.append(value.cast(f.dataType).alias(f.name))
        flags.append((f.name, text.isNotNull() & value.isNull()))
    return df.select(*keep, *casts, names_where(flags).alias(bad_column))


def is_positive_number(text: Column) -> Column:
    """True when text, after trimming ASCII spaces, is a decimal number
    (optional sign and exponent) or signed Infinity, and is above zero.
    NaN, hexadecimal, type suffixes, comma decimals, non-ASCII digits, empty
    text and NULL are not numbers."""
    value = parse_double(text, specials="infinity_only")
    return F.coalesce(value > F.lit(0.0), F.lit(False))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text ``column`` is a number above zero, unchanged."""
    return df.filter(is_positive_number(F.col(column)))
