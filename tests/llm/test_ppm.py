"""PPM scores against a plain model that keeps a dictionary for each context."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import ppm

LEARNT = ["the cat sat", "The\ncat sat  on the mats", "", None, "catalogue of the mat é", "x" * 40]
HELD = ["the cattle sat", "zebra", " ", "mat mat mat"]


class PlainModel:
    def __init__(self, texts):
        self.seen = defaultdict(Counter)
        for words in texts:
            text = running(words)
            for i in range(ppm.ORDER, len(text)):
                for order in range(ppm.ORDER + 1):
                    self.seen[text[i - order:i]][text[i]] += 1

    def probability(self, context, byte):
        excluded, p = set(), 1.0
        for start in range(len(context) + 1):
            seen = {b: n for b, n in self.seen.get(context[start:], {}).items() if b not in excluded}
            if seen:
                mass = sum(seen.values()) + len(seen)
                if byte in seen:
                    return p * seen[byte] / mass
                p *= len(seen) / mass
                excluded |= seen.keys()
        return p / max(256 - len(excluded), 1)

    def log10(self, words):
        text = running(words)
        return sum(math.log10(self.probability(text[i - ppm.ORDER:i], text[i])) for i in range(ppm.ORDER, len(text)))


def running(words):
    return b" " * ppm.ORDER + b"".join(w + b" " for w in words)


def words_of(text):
    return (text or "").encode().lower().split()


def test_probabilities_add_up_to_one():
    model = PlainModel(map(words_of, LEARNT))
    for context in (b" ", b" c", b" cat", b"q", b"alogu", b"cat s", b"e cat"):
        assert sum(model.probability(context, b) for b in range(256)) == pytest.approx(1)


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 150)
    rows = [(i, t, i < len(LEARNT), "c") for i, t in enumerate(LEARNT + HELD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block boolean, word string")
    found = {r.doc_id: r for r in ppm.score_texts(docs, F.col("block")).collect()}
    counts = Counter(w for t in LEARNT for w in words_of(t))
    tokens, distinct = sum(counts.values()) + len(LEARNT), len(counts) + 1
    model, end = PlainModel(map(words_of, LEARNT)), (len(LEARNT) + 0.5) / (tokens + 1)

    assert len(found) == len(rows)
    for i, text, learn, _ in rows:
        words = words_of(text)
        seen = [counts[w] for w in words] + [len(LEARNT)]
        assert (found[i].learnt_from, found[i].train_tokens) == (learn, tokens)
        assert (found[i].n_tokens, found[i].n_known) == (len(seen), sum(c > 0 for c in seen))
        assert found[i].base_score == pytest.approx(
            sum(math.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1))) for c in seen))
        assert found[i].score == pytest.approx(
            model.log10(words) + len(words) * math.log10(1 - end) + math.log10(end))


def test_word_order_matters(spark):
    rows = [(i, "we go to the old mill by the sea") for i in range(20)] + [(20, "sea the we mill old to by go the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ppm.score_texts(docs, F.col("doc_id") < 19).collect()}
    assert scores[19] > scores[20] + 5


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in ppm.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert scores[1].n_known == 0 and scores[1].score < scores[2].score <= 0
    assert ppm.score_texts(docs.limit(0), F.lit(True)).count() == 0
