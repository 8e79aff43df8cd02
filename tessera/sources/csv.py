"""CSV folders with a header line, read as all-text columns.

The defaults make a write-then-read round trip exact: NULL is an unquoted
empty field, the empty string is ``""``, quotes are doubled, and commas,
line feeds, leading and trailing spaces and the text ``\\N`` survive. Spark's
own defaults would trim spaces and read ``""`` back as NULL.

Because a quoted field may hold line feeds, ``csv_scan`` parses files with
``multiLine``, which reads each file in one task. That suits folders of many part
files. ``csv_line_scan`` reads the same rows from few large files, each in many
tasks, and tells the line that every record begins on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import with_running_max
from tessera.workspace import run_dir

# Read-side NULL marker: only an unquoted empty field maps to it, so a quoted
# empty field stays the empty string.
_NULL_MARKER = "\u0000tessera-null\u0000"

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV file or folder with a header; every column is text, named
    by the header. Extra ``options`` override the defaults."""
    return spark.read.options(**{**READ_OPTIONS, **options}).csv(path)


# Lines of one file whose records span several lines meet in tasks of 2 ** this many lines.
LINE_SPAN_BITS = 20


def _whole_records(spark: SparkSession, path: str, quote: str) -> DataFrame:
    """The records of CSV files as text (``record``), with the ``line_no`` that
    each begins on; lines end at every line feed, also inside quotes.

    Spark cuts a large file into blocks of lines. A line feed ends a record when
    the quotes before it are even in number, so the quotes and lines of each block
    are counted first; what the blocks before hold then tells every line whether
    it stands inside quotes.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))).alias("_quotes"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    blocks = lines.groupBy("_file", "_block").agg(F.sum("_quotes").alias("_q"), F.count("*").alias("_n")).select(
        "_file", "_block", before("_q").alias("_quotes_before"), before("_n").alias("_lines_before"))
    here = Window.partitionBy("_file", "_block").orderBy("_read")
    closed = F.col("_quotes_before") + F.sum("_quotes").over(here)
    target = run_dir(spark, "csv-lines")
    lines.join(blocks, ["_file", "_block"]).select(
        "_file", "value", (F.col("_lines_before") + F.row_number().over(here)).alias("line_no"),
        ((closed - F.col("_quotes")) % 2 == 1).alias("_continues"), (closed % 2 == 1).alias("_open")
    ).write.parquet(target)

    placed = spark.read.parquet(target)
    whole = placed.where("not _continues and not _open").select("_file", "line_no", F.col("value").alias("record"))
    begun = placed.where("_continues or _open").withColumn("_start", F.expr("if(_continues, null, line_no)"))
    parts = with_running_max(begun, ["_file"], "line_no", "_start", "_record", LINE_SPAN_BITS)
    joined = parts.groupBy("_file", F.col("_record").alias("line_no")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda line: line["value"]), "\n").alias("record"))
    return whole.unionByName(joined)


def csv_line_scan(spark: SparkSession, path: str, **options) -> DataFrame:
    """The rows of ``csv_scan`` with ``line_no``, the line of its file on which
    each begins; the header is line 1. Every file is read by many tasks, so it may
    be larger than a worker's memory; a single record may not."""
    names = csv_scan(spark, path, **options).schema
    rules = {k: v for k, v in {**READ_OPTIONS, **options}.items() if k not in ("header", "inferSchema", "multiLine")}
    records = _whole_records(spark, path, options.get("quote", '"')).select(
        "line_no", F.regexp_replace("record", r"\r\z", "").alias("record"))
    rows = records.where("line_no > 1 and record <> ''")
    return rows.select("line_no", F.from_csv("record", F.lit(names.toDDL()), rules).alias("_row")).select(
        "line_no", "_row.*")


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> str:
    """Write ``df`` as a folder of CSV part files, each starting with the
    header line. Fails, leaving the path untouched, when it already exists
    (unless ``mode`` says otherwise)."""
    df.write.mode(mode).options(**{**WRITE_OPTIONS, **options}).csv(path)
    return path
