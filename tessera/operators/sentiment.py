"""Document sentiment from a word-weight lexicon: a score and a magnitude
per document.

Method (lexicon-based, after Taboada et al., Computational Linguistics
37(2), 2011, with a bounded per-sentence transform of our own):

1. Sentences are the pieces between runs of ``.``, ``!``, ``?`` and line
   feeds. Tokens are maximal runs of Unicode letters, lower-cased.
2. A token's weight is its lexicon weight, else 0; ``r`` is the sum over a
   sentence and ``s = 1000 * r / (|r| + 4)`` truncated toward zero.
3. Over the sentences that hold at least one token:
   ``score = sum(s) / (1000 * sentences)`` and ``magnitude = sum(|s|) / 1000``.
4. Text without tokens scores 0 and 0; NULL text gives NULL and NULL.
   Negation is not handled.

Plan: sentences and tokens are exploded (keeping empty and NULL documents
with ``explode_outer``), tokens are joined to the lexicon (Spark broadcasts it
below ``spark.sql.autoBroadcastJoinThreshold``), then two partially
aggregated group-bys sum per sentence and per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_BREAKS = r"[.!?\n]+"
TOKEN = r"\p{L}+"


def sentiment(docs: DataFrame, lexicon: DataFrame, id_col: str = "doc_id",
              text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(id, score, magnitude)`` for every document (plus ``keep`` columns,
    which must be functionally dependent on the id)."""
    keep = keep or []
    sentences = docs.select(
        id_col, *keep, F.col(text_col).isNull().alias("_null"),
        F.posexplode_outer(F.split(F.col(text_col), SENTENCE_BREAKS, -1)).alias("_sidx", "_sentence"))
    tokens = sentences.select(
        id_col, *keep, "_null", "_sidx",
        F.explode_outer(F.transform(F.regexp_extract_all("_sentence", F.lit(TOKEN), 0),
                                    lambda t: F.lower(t))).alias("_token"))
    lex = lexicon.select(F.col("word").alias("_word"), F.col("weight").cast("long").alias("_weight"))
    weighted = tokens.join(lex, tokens["_token"] == lex["_word"], "left")
    per_sentence = weighted.groupBy(id_col, *keep, "_sidx").agg(
        F.sum(F.coalesce(F.col("_weight"), F.lit(0))).alias("_r"),
        F.count("_token").alias("_tokens"),
        F.max("_null").alias("_null"))
    s = F.expr("(1000 * _r) div (abs(_r) + 4)")
    per_sentence = per_sentence.withColumn("_s", F.when(F.col("_tokens") > 0, s))
    per_doc = per_sentence.groupBy(id_col, *keep).agg(
        F.count("_s").alias("_n"), F.sum("_s").alias("_sum"),
        F.sum(F.abs("_s")).alias("_abs"), F.max("_null").alias("_null"))
    score = (F.when(F.col("_null"), F.lit(None).cast("double"))
             .when(F.col("_n") == 0, F.lit(0.0))
             .otherwise(F.col("_sum") / (F.lit(1000.0) * F.col("_n"))))
    magnitude = (F.when(F.col("_null"), F.lit(None).cast("double"))
                 .otherwise(F.coalesce(F.col("_abs"), F.lit(0)) / F.lit(1000.0)))
    return per_doc.select(id_col, *keep, score.alias("score"), magnitude.alias("magnitude"))
