"""Conversations as one text each, which parses back to the same turns.

The grammar of a turn is ``<|im_start|>ROLE`` line feed ``TEXT<|im_end|>`` line
feed. Every rendered turn is parsed again; where the result is not the source,
because the role or text holds control strings, the turn is rendered with them
escaped: ``<|`` becomes ``<\\|``, and one backslash more is put into what already
looks escaped, so the parser can undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: In a role, which ends at a line feed, this stands for a line feed.
ROLE_FEED = "<~|"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)(~?+\|)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Undo the escaping of a turn's text."""
    return F.regexp_replace(text, r"<\\(\\*+)(~?+\|)", r"<$1$2")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substr(piece, F.length(role) + 2), END, 1)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_FEED), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30), turn)


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text",
                         learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``, the
    spans of ``formatted`` (code points, end exclusive) that hold the texts of
    ``learnt_role``, which training learns.

    Turns are ordered by number, then role and text; repeated rows are repeated
    turns. NULL roles and texts are empty. A conversation is one text, so all its
    turns meet in one task.
    """
    role, text = F.coalesce(role_column, F.lit("")), F.coalesce(text_column, F.lit(""))
    rows = turns.select(F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"), role.alias("role"),
                        text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = parse_turns(plain) == F.array(F.struct("role", "text"))
    safe_role = F.replace(_escape(F.col("role")), F.lit("\n"), F.lit(ROLE_FEED))
    shown = F.when(same, F.struct(F.col("role").alias("role"), F.col("text").alias("text"))).otherwise(
        F.struct(safe_role.alias("role"), _escape(F.col("text")).alias("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("shown", shown)
              .withColumn("rendered", _render(F.col("shown.role"), F.col("shown.text")))
              .withColumn("end", F.sum(F.length("rendered")).over(order)))
    stop = F.col("end") - len(END) - 1
    span = F.when(F.col("role") == learnt_role, F.struct(
        (stop - F.length("shown.text")).alias("start"), stop.alias("end")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("end", "rendered"))),
                                 lambda t: t["rendered"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted texts say when they are read back: the
    number and SHA-256 of the turns, and the length and SHA-256 of the text that
    training learns."""
    read = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescape(F.substr(
            F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
