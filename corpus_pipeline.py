"""From raw documents to token files: drop toxic documents, keep one of each
near-duplicate group, cut benchmark passages, mix the sources and tokenize.

``run(spark, folder)`` reads ``folder/documents.parquet`` (and ``labels`` and
``benchmark`` beside it) and returns the token rows. Every stage is written as
Parquet below the session's checkpoint folder and read again by the next, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, jobs, mixing, simhash, token_files, toxicity
from tessera.workspace import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that benchmark items hold."""
    clean = contamination.remove_leaks(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources gain on large ones."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of the token files written from the documents, which come from
    Parquet files and stay in the random order that these have."""
    path = run_dir(spark, "pipeline-tokens")
    mixed = F.struct("_metadata.file_name", "_metadata.row_index")
    token_files.write_token_files(docs, path, jobs.tokenizer_path(), order=mixed)
    return token_files.with_starts(token_files.read_token_files(spark, path)).select(
        "doc_id", "start", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmarks),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
