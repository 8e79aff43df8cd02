"""Text reports over cell tables: the newest value of one column for every
key under some prefixes, rendered one line per key, and the same lines
joined into one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import has_prefix, in_any_range, prefix_range
from tessera.functions.versions import is_column, newest


def require(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Fail the job when any row breaks ``ok`` (NULL counts as broken).

    The check is a filter, not a projected column, so it runs even when a
    caller later prunes columns or only counts rows.
    """
    return df.filter(F.when(F.coalesce(ok, F.lit(False)), F.lit(True))
                     .otherwise(F.raise_error(message).cast("boolean")))


def newest_text_per_key(cells: DataFrame, prefixes, family: str, qualifier: str) -> DataFrame:
    """``(row_key_bytes, row_key, value)`` for every key under ``prefixes``:
    the newest ``family:qualifier`` value, both decoded as UTF-8.

    The job fails when a key in scope lacks the column or when the key or
    the chosen value is not UTF-8. Rows are not filtered to the column before
    grouping, or keys that lack it would vanish instead of failing.
    """
    scope = in_any_range(F.col("row_key"), [prefix_range(p) for p in prefixes])
    latest = (cells.filter(scope)
              .groupBy("row_key")
              .agg(newest(is_column(family, qualifier)).alias("v")))
    column = f"{family}:{qualifier}"
    hex_key = F.hex("row_key")
    checked = require(latest, F.col("v").isNotNull(),
                      F.concat(F.lit(f"row key 0x"), hex_key, F.lit(f" has no version of {column}")))
    checked = require(checked, F.is_valid_utf8("row_key"),
                      F.concat(F.lit("row key 0x"), hex_key, F.lit(" is not valid UTF-8")))
    checked = require(checked, F.is_valid_utf8(F.col("v.value")),
                      F.concat(F.lit(f"newest {column} of row key 0x"), hex_key,
                               F.lit(" is not valid UTF-8")))
    return checked.select(
        F.col("row_key").alias("row_key_bytes"),
        F.col("row_key").cast("string").alias("row_key"),
        F.col("v.value").cast("string").alias("value"),
    )


def build_lines(cells: DataFrame, prefixes, family: str, qualifier: str,
                label: str | None = None) -> DataFrame:
    """One report line per key: ``Rowkey: <key>, <label>: <value>``."""
    label = label or qualifier
    rows = newest_text_per_key(cells, prefixes, family, qualifier)
    return format_rows(rows, "Rowkey: {}, " + label + ": {}",
                       "row_key", "value")


def format_rows(df: DataFrame, template: str, *cols: str, name: str = "line") -> DataFrame:
    """Add one text line per row rendered from a ``{}`` template, e.g.
    ``format_rows(df, "Rowkey: {}, os_build: {}", "row_key", "os_build")``.
    The template's literal text is kept exactly; a NULL value renders as
    ``null``."""
    parts = template.split("{}")
    if len(parts) != len(cols) + 1:
        raise ValueError(f"template has {len(parts) - 1} slots for {len(cols)} columns")
    pieces = [F.lit(parts[0])]
    for c, text in zip(cols, parts[1:]):
        pieces += [F.coalesce(F.col(c).cast("string"), F.lit("null")), F.lit(text)]
    return df.withColumn(name, F.concat(*pieces))


def kind_of(key: Column, kinds: dict[str, str]) -> Column:
    """The name of the first prefix in ``kinds`` (name -> prefix) that
    ``key`` starts with."""
    out = None
    for name, prefix in kinds.items():
        cond = has_prefix(key, prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def join_lines(lines: DataFrame, line: str = "line", order: str = "row_key_bytes",
               sep: str = "\n") -> DataFrame:
    """All lines joined with ``sep`` in ``order`` as one text; the empty
    string when there are none.

    The lines are range-partitioned on the order column and each range is
    joined in its own task; the last step only concatenates the range texts
    in range order, so no task ever sorts the whole report.
    """
    ranged = lines.select(F.col(order).alias("_o"), F.col(line).alias("_l")).repartitionByRange("_o")
    chunks = (ranged.withColumn("_chunk", F.spark_partition_id())
              .groupBy("_chunk")
              .agg(F.expr(f"listagg(_l, '{_sql_escape(sep)}') WITHIN GROUP (ORDER BY _o)").alias("_t")))
    text = chunks.agg(F.expr(f"listagg(_t, '{_sql_escape(sep)}') WITHIN GROUP (ORDER BY _chunk)").alias("_t"))
    return text.select(F.coalesce(F.col("_t"), F.lit("")).alias("report"))


def _sql_escape(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
