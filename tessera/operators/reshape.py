"""Conversions between lines, typed rows and cells.

- ``split_lines``: ``row_key,value`` text lines to key and value, with a
  validity flag and a rejection reason instead of an exception.
- ``lines_to_cells``: valid lines to versions of one fixed column.
- ``rows_to_cells``: a typed table to cells, one cell per non-NULL column.
- ``cells_to_rows``: cells back to one typed row per key from the newest
  version of chosen columns, failing or flagging bad values.

All are narrow transformations except ``cells_to_rows``, which is one
aggregate with a map-side step.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import names_where, parse_double, parse_long, parse_timestamp_offset, to_text, utf8_text
from tessera.functions.text import python_text as python_text_of
from tessera.functions.versions import is_column, newest
from tessera.operators.report import require
from tessera.sources.cellstore import now_micros


# --- lines ---------------------------------------------------------------------

def split_lines(df: DataFrame, data: str = "data", sep: str = ",") -> DataFrame:
    """Add ``row_key``, ``value``, ``valid`` and ``reason`` for a line held
    as UTF-8 bytes in ``data``.

    A line is valid when it decodes and holds exactly one ``sep``; nothing is
    trimmed, so spaces and a trailing carriage return stay in the fields. The
    reason is the first failing check: ``not_utf8``, ``field_count``,
    ``empty_key`` (the key check is for cell writers; ``valid`` only asks for
    two fields).
    """
    line = utf8_text(data)
    parts = F.split(line, _regex_literal(sep), -1)
    two = line.isNotNull() & (F.size(parts) == 2)
    key = F.when(two, parts.getItem(0))
    value = F.when(two, parts.getItem(1))
    reason = (F.when(line.isNull(), F.lit("not_utf8"))
              .when(~two, F.lit("field_count"))
              .when(key == F.lit(""), F.lit("empty_key")))
    return df.select("*", key.alias("row_key"), value.alias("value"),
                     two.alias("valid"), reason.alias("reason"))


def _regex_literal(s: str) -> str:
    return re.escape(s)


def cell_put(df: DataFrame, key: str, value: str, family: str, qualifier: str,
             ts_micros: Column | None = None, seq: Column | None = None) -> DataFrame:
    """One new version of the fixed column ``family:qualifier`` per input
    row, keyed by ``key``; other cells of the row are untouched because
    writes only append. Text keys and values are stored as UTF-8 bytes.
    Rows with a NULL or empty key or a NULL value are not written (route them
    first). Without ``ts_micros``/``seq`` every version of the write gets one
    driver-side timestamp and sequence 0."""
    ts_micros = ts_micros if ts_micros is not None else F.lit(now_micros())
    seq = seq if seq is not None else F.lit(0)

    def as_bytes(c: str) -> Column:
        t = df.schema[c].dataType.typeName()
        return F.col(c) if t == "binary" else F.encode(F.col(c).cast("string"), "UTF-8")

    ok = df.filter(F.col(key).isNotNull() & (F.length(key) > 0) & F.col(value).isNotNull())
    return ok.select(
        as_bytes(key).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(bytearray(qualifier.encode("utf-8"))).alias("qualifier"),
        ts_micros.cast("long").alias("ts_micros"),
        seq.cast("long").alias("seq"),
        as_bytes(value).alias("value"),
    )


def lines_to_cells(lines: DataFrame, family: str, qualifier: str,
                   ts_micros: Column, seq: Column) -> DataFrame:
    """Cell versions of ``family:qualifier`` from split lines that are
    valid and have a non-empty key (``reason`` is NULL)."""
    return cell_put(lines.filter(F.col("reason").isNull()), "row_key", "value", family, qualifier,
                    ts_micros, seq)


def transcode_columns(df: DataFrame, types: dict[str, str], null_text: str | None = None,
                      python_text: bool = False) -> DataFrame:
    """Convert whole columns between values and their text bytes.

    ``types`` maps a column to ``"bytes"`` (any value to UTF-8 text bytes),
    or, for byte columns, to ``"string"`` (UTF-8 decode), ``"bigint"`` or
    ``"double"`` (decode and parse with the exact text rules). A value that
    does not convert is NULL; other columns pass through. ``null_text`` and
    ``python_text`` shape the text bytes as in ``rows_to_cells``.
    """
    out = []
    for f in df.schema.fields:
        target = types.get(f.name)
        c = F.col(f.name)
        if target is None:
            out.append(c)
        elif target == "bytes":
            text = python_text_of(c, f.dataType) if python_text else to_text(c, f.dataType)
            text = text if null_text is None else F.coalesce(text, F.lit(null_text))
            out.append(F.encode(text, "UTF-8").alias(f.name))
        elif target in ("string", "bigint", "double"):
            out.append(PARSERS[target](utf8_text(c)).alias(f.name))
        else:
            raise ValueError(f"unknown target {target!r} for {f.name}")
    return df.select(*out)


# --- rows to cells -------------------------------------------------------------------

def key_is_usable(key: str = "row_key") -> Column:
    return F.col(key).isNotNull() & (F.col(key) != F.lit(""))


def rows_to_cells(df: DataFrame, key: str = "row_key", family: str = "cf",
                  ts_micros: Column | None = None, seq: Column | None = None,
                  null_text: str | None = None, python_text: bool = False) -> DataFrame:
    """One cell per non-NULL column of each row, keyed by ``key``.

    The key must be non-NULL, non-empty text and is not stored as a cell;
    rows without a usable key give nothing (route them with
    ``key_is_usable`` first). The qualifier is the column name and the value
    the column as text (``tessera.functions.text.to_text``). With
    ``null_text`` a NULL column becomes a cell holding that text instead of
    being omitted. With ``python_text`` floats and booleans are written as
    Python's ``str()`` writes them (``10000000.0`` rather than ``1.0E7``),
    through an Arrow batch function; the default stays in the JVM. A narrow
    ``unpivot``: no shuffle.

    Without ``ts_micros`` the version time is that of the call. Without ``seq``
    every row gets a number of its own, so rows that share a key stay whole: the
    newest version of each column comes from the same row.
    """
    ts_micros = ts_micros if ts_micros is not None else F.lit(now_micros())
    seq = seq if seq is not None else F.monotonically_increasing_id()
    values = [f for f in df.schema.fields if f.name != key]
    texts = []
    for f in values:
        t = (python_text_of(F.col(f.name), f.dataType) if python_text
             else to_text(F.col(f.name), f.dataType))
        if null_text is not None:
            t = F.coalesce(t, F.lit(null_text))
        texts.append(t.alias(f.name))
    as_text = df.filter(key_is_usable(key)).select(
        F.col(key).cast("string").alias("_key"), ts_micros.cast("long").alias("_ts"),
        seq.cast("long").alias("_seq"), *texts)
    long_form = as_text.unpivot(["_key", "_ts", "_seq"], [f.name for f in values],
                                "_qualifier", "_text")
    return long_form.filter(F.col("_text").isNotNull()).select(
        F.encode("_key", "UTF-8").alias("row_key"),
        F.lit(family).alias("family"),
        F.encode("_qualifier", "UTF-8").alias("qualifier"),
        F.col("_ts").alias("ts_micros"),
        F.col("_seq").alias("seq"),
        F.encode("_text", "UTF-8").alias("value"),
    )


# --- cells to rows -------------------------------------------------------------------

PARSERS = {
    "bigint": lambda s: parse_long(s, spaces=True),
    "bigint_bare": lambda s: parse_long(s, spaces=False),
    "double": lambda s: parse_double(s, specials="any_case"),
    "string": lambda s: s,
    "timestamp": parse_timestamp_offset,
    "boolean01": lambda s: F.when(s == F.lit("1"), F.lit(True)).when(s == F.lit("0"), F.lit(False)),
}


def cells_to_rows(cells: DataFrame, columns: dict[str, tuple[str, str, str]],
                  key_as: str = "field1", on_error: str = "fail",
                  skip_bad_keys: bool = False) -> DataFrame:
    """One typed row per key from the newest version of each named column.

    ``columns`` maps an output name to ``(family, qualifier, parser)`` with a
    parser from ``PARSERS``. The newest version is chosen first and parsed
    second, so a bad newest value never falls back to an older one. Rows are
    not filtered to the wanted columns before grouping, so a key that lacks
    one of them is seen.

    ``on_error="fail"``: the job fails on a key that is not UTF-8, a missing
    column, or a value that does not parse. ``on_error="flag"``: such values
    are NULL and a ``bad`` array lists the missing or failing columns in
    output order (a non-UTF-8 key gives a NULL key). With ``skip_bad_keys``
    keys that are not UTF-8 are dropped instead.
    """
    return _cells_to_rows(cells, columns, key_as, on_error, skip_bad_keys, optional=())


def _cells_to_rows(cells, columns, key_as, on_error, skip_bad_keys, optional):
    latest = cells.groupBy("row_key").agg(
        *[newest(is_column(fam, q)).alias(f"_v_{name}") for name, (fam, q, _) in columns.items()])
    if skip_bad_keys:
        latest = latest.filter(F.is_valid_utf8("row_key"))
    key_text = utf8_text("row_key")
    parsed, problems = [], []
    for name, (_, _, parser) in columns.items():
        raw = F.col(f"_v_{name}.value")
        text = utf8_text(raw)
        value = PARSERS[parser](text)
        present = F.col(f"_v_{name}").isNotNull()
        bad = (~present if name not in optional else F.lit(False)) | (present & value.isNull())
        parsed.append((name, value))
        problems.append((name, bad))
    if on_error == "fail":
        checked = require(latest, F.is_valid_utf8("row_key"),
                          F.concat(F.lit("row key 0x"), F.hex("row_key"), F.lit(" is not valid UTF-8")))
        for name, bad in problems:
            checked = require(checked, ~bad, F.concat(
                F.lit(f"column {name} of row key "), key_text.cast("string"),
                F.lit(" is missing or does not parse")))
        return checked.select(key_text.alias(key_as), *[v.alias(n) for n, v in parsed])
    if on_error == "flag":
        return latest.select(key_text.alias(key_as), *[v.alias(n) for n, v in parsed],
                             names_where(problems).alias("bad"))
    raise ValueError(f"unknown on_error {on_error!r}")


def cells_to_rows_optional(cells: DataFrame, columns: dict[str, tuple[str, str, str]],
                           key_as: str = "row_key", skip_bad_keys: bool = True) -> DataFrame:
    """Like ``cells_to_rows`` in flag mode, but a column a key never wrote is
    NULL without being flagged; only values that do not parse are bad."""
    return _cells_to_rows(cells, columns, key_as, "flag", skip_bad_keys, optional=tuple(columns))
