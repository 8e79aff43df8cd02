"""Corpus jobs over a folder of input tables: each reads whole tables, calls
one operator of this package and returns one digest row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    contamination,
    filter_audit,
    mixing,
    personal_data,
    ppm,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_rules,
)
from tessera.workspace import read_table, run_dir


def tokenizer_path() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remainder(divisor: int):
    """CRC-32 of doc_id as text, modulo ``divisor``: which fold a document is in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read back where each document's
    ids start, how many there are and their checksum."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path())
    # Starts come first: they read no ids.
    rows = token_files.with_starts(token_files.read_token_files(spark, path))
    return token_files.with_checksums(rows.select("doc_id", "start", "n_tokens", "ids"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items,
    and which items these are."""
    found = contamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.PairModel:
    """The toxicity model fitted on the labelled documents outside the held-out fold."""
    return toxicity.train(documents, read_table(spark, folder, "labels").where(remainder(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is never learnt from."""
    documents = read_table(spark, folder, "documents")
    scores = toxicity.toxicity_scores(documents, toxicity_model(spark, documents, folder))
    return scores.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that each source's share follows the square root
    of its size, in a global random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


#: Hosts and paths that the crawl's pages are judged by.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), PAGE_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    scores = ppm.score_texts(read_table(spark, folder, "documents"), remainder(10) != 0)
    return scores.select("doc_id", (~F.col("learnt_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    sure = F.filter("spans", lambda s: s["rule"])
    counts = [F.size(F.filter(sure, lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(sure), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in every order: A short
    texts, B repeated words, C capital letters, D symbols, E copies."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    faults = filter_audit.text_faults(read_table(spark, folder, "documents"), ["doc_id", "lang"])
    return filter_audit.audit_filters(
        faults.join(labels, "doc_id", "left"), F.coalesce("lang", F.lit("")),
        {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("symbols"),
         "E": F.col("copied")},
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def byte_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Where every document goes when all are cut into shards of equal bytes, in
    ascending order of their ids."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", sharding.text_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(sizes, shards, ["doc_id", "text_crc32"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
