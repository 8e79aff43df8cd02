"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words, each hashed to one of ``HASH_BUCKETS`` buckets.
Every bucket has a weight and a vector, and the product of two vectors is the
weight of the pair: an insult together with a mention of a group can so weigh more
than the two alone. Texts of equal words are learnt from once, however many copies
there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import alphanumeric_pieces, small_batches, value_bytes

HASH_BUCKETS = 1 << 20
#: The model is fitted on the driver, on at most about this many labelled
#: documents: four bytes for each distinct word of each document.
MAX_TRAINING_ROWS = 100_000


@dataclass
class PairModel:
    """Intercept, and for every bucket a row of its weight and its pair vector."""

    intercept: float
    terms: np.ndarray

    def score(self, text: bytes) -> float:
        """The probability that a text is toxic."""
        terms = self.terms[np.array(text_buckets(text), np.int64)]
        sums = terms.sum(0, dtype=float)
        pairs = ((sums[1:] ** 2).sum() - (terms[:, 1:] ** 2).sum(dtype=float)) / 2
        margin = self.intercept + sums[0] + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def text_buckets(text: bytes) -> list[int]:
    """The distinct buckets of a text's words, in order."""
    words = set()
    for piece in alphanumeric_pieces(text):
        words.update(piece)
    return sorted({zlib.crc32(word) % HASH_BUCKETS for word in words})


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", factors: int = 4, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0) -> PairModel:
    """Fit the model on the documents that ``labels`` gives a 0/1 label; rows
    with another or no label are left out. Above ``max_rows`` labels a random
    sample of about that many is used, so the labels go to the documents and no
    text is shuffled. With fewer than two kinds of labels, the score is the label
    (0 without any) for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [text_buckets(value_bytes(text)) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                  names=["label", "buckets"])

    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    total = known.count()
    if total > max_rows:
        known = known.sample(max_rows / total, seed)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(known), "id").select("label", "text")
    rows = rows.mapInArrow(run, "label double, buckets array<int>")
    # Copies with different labels count as one text with their mean label.
    sample = rows.groupBy("buckets").agg(F.avg("label").alias("label")).select(
        "buckets", "label", F.xxhash64(F.lit(seed), "buckets").alias("place")).toArrow().sort_by("place")
    labels = sample["label"].to_numpy()
    if not len(labels) or labels.max() == 0 or labels.min() == 1:
        return PairModel(500.0 if len(labels) and labels[0] else -500.0, np.zeros((HASH_BUCKETS, 1), np.float32))
    buckets = sample["buckets"].combine_chunks()
    return PairModel(*_fit(buckets.flatten().to_numpy(), buckets.offsets.to_numpy(), labels, factors, seed))


def _fit(buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray, factors: int, seed: int,
         batch_rows: int = 512, epochs: int = 3, least_steps: int = 150, step: float = 0.1,
         decay: float = 1e-5) -> tuple[float, np.ndarray]:
    """Intercept and terms of least logistic loss, by AdaGrad over batches of
    texts. Text i has the buckets from ``offsets[i]`` to ``offsets[i + 1]``."""
    random = np.random.default_rng(seed)
    trust = _trust(buckets, offsets, labels)[:, None]
    terms = random.standard_normal((HASH_BUCKETS, factors + 1), np.float32) * np.float32(0.01)
    terms[:, 0] = 0
    spread = np.full_like(terms, 1e-6)
    intercept, intercept_spread = 0.0, 1e-6
    starts = np.arange(0, len(labels), batch_rows)
    for _ in range(max(epochs, -(-least_steps // len(starts)))):
        for start in random.permutation(starts):
            end = min(start + batch_rows, len(labels))
            size = end - start
            text = np.repeat(np.arange(size), np.diff(offsets[start:end + 1]))
            own, place = np.unique(buckets[offsets[start]:offsets[end]], return_inverse=True)
            values = terms[own] * trust[own]
            sums = _sums(text, values[place], size)
            squares = np.bincount(text, (values[:, 1:] ** 2).sum(1)[place], size)
            margin = intercept + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels[start:end]) / size
            sums[:, 0] = 1
            gradient = _sums(place, (error[:, None] * sums)[text], len(own))
            gradient[:, 1:] -= gradient[:, :1] * values[:, 1:]
            gradient = gradient * trust[own] + decay * terms[own]
            spread[own] += gradient ** 2
            terms[own] -= step * gradient / np.sqrt(spread[own])
            intercept_spread += error.sum() ** 2
            intercept -= step * error.sum() / np.sqrt(intercept_spread)
    return float(intercept), terms * trust


def _sums(group: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
    """The sum of the rows of each group."""
    return np.stack([np.bincount(group, column, groups) for column in np.ascontiguousarray(rows.T)], 1)


def _trust(buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray, part: int = 10_000) -> np.ndarray:
    """How readily each bucket learns, from 0 to 1: the squared distance of its
    texts' labels from the expected number, over its variance, against what the
    luckiest of all buckets reaches by chance. Without it, the many words of one or
    two texts would learn these by heart."""
    seen, toxic = np.zeros(HASH_BUCKETS), np.zeros(HASH_BUCKETS)
    for start in range(0, len(labels), part):
        cuts = offsets[start:start + part + 1]
        own = buckets[cuts[0]:cuts[-1]]
        seen += np.bincount(own, minlength=HASH_BUCKETS)
        toxic += np.bincount(own, np.repeat(labels[start:start + part], np.diff(cuts)), HASH_BUCKETS)
    share = labels.mean()
    surprise = (toxic - seen * share) ** 2 / (seen * share * (1 - share) + 1)
    return (surprise / (surprise + 2 * np.log(np.count_nonzero(seen) + 2))).astype(np.float32)


def toxicity_scores(documents: DataFrame, model: PairModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row. NULL texts score like
    empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [shared.value.score(value_bytes(text)) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: PairModel, text_column: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = [shared.value.score(value_bytes(text)) < threshold for text in batch.column(place)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
