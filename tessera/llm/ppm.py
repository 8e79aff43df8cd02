"""Language-model scores of texts by prediction by partial matching (PPM).

Every byte of the running text is predicted from up to four bytes before it, across
the spaces between words. Where a context has not seen the byte, the model escapes to
the next shorter one, in which nothing that the longer context has seen is counted.

A byte's code length depends on nothing but the byte and the four before it, so it is
computed once for each distinct run of five bytes, by joins with stored tables of all
contexts. Texts are dealt into blocks of bounded size. A block asks for its distinct
words and runs only, so what moves between tasks is the text, once, and these.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.words import value_bytes, word_pieces

ORDER = 4
BLOCK_BYTES = 32 << 20


def word_runs(text: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of ``text``, piece by piece, and for every byte of them and of the
    space after each a number that holds the ``ORDER`` bytes before and the byte.
    Spaces stand before the text."""
    before = b" " * ORDER
    for words in word_pieces(text):
        if words:
            running = before + b" ".join(words) + b" "
            before = running[-ORDER:]
            values = np.frombuffer(running, np.uint8).astype(np.int64)
            runs = values[ORDER:].copy()
            for i in range(1, ORDER + 1):
                runs |= values[ORDER - i:len(values) - i] << (8 * i)
            yield words, runs


class _RunCounts:
    """How often each run occurs. Runs are counted as they come, a few million at a time."""

    def __init__(self) -> None:
        self.runs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._new: list[np.ndarray] = []

    def add(self, runs: np.ndarray) -> None:
        self._new.append(runs)
        if sum(map(len, self._new)) > 4 << 20:
            self.settle()

    def settle(self) -> None:
        if self._new:
            new, times = np.unique(np.concatenate(self._new), return_counts=True)
            self.runs, place = np.unique(np.concatenate([self.runs, new]), return_inverse=True)
            self.times = np.bincount(place, np.concatenate([self.times, times]), len(self.runs)).astype(np.int64)
            self._new = []


def _count_block(block: pa.Table) -> pa.Table:
    """The distinct words and runs of a block of texts, and how often those to learn from have them."""
    learnt, others = Counter(), set()
    runs = {True: _RunCounts(), False: _RunCounts()}
    for text, learn in zip(block["text"], block["learn"].to_pylist(), strict=True):
        for words, found in word_runs(value_bytes(text)):
            (learnt if learn else others).update(words)
            runs[learn].add(found)
    for counted in runs.values():
        counted.settle()
    words = [*learnt, *(others - learnt.keys())]
    learnt_runs, times = runs[True].runs, runs[True].times
    other_runs = np.setdiff1d(runs[False].runs, learnt_runs, assume_unique=True)
    counts = np.zeros(len(words) + len(learnt_runs) + len(other_runs), np.int64)
    counts[:len(learnt)] = list(learnt.values())
    counts[len(words):len(words) + len(times)] = times
    all_runs = np.concatenate([learnt_runs, other_runs])
    return pa.table({
        "block": np.full(len(counts), block["block"][0].as_py(), np.int64),
        "word": pa.chunked_array([pa.array(words, pa.binary()), pa.nulls(len(all_runs), pa.binary())]),
        "run": pa.chunked_array([pa.nulls(len(words), pa.int64()), pa.array(all_runs)]),
        "learnt": counts})


def _ending(run: str, order: int) -> Column:
    """The last ``order`` bytes before a run's last byte, and that byte."""
    return F.col(run).bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))


def code_runs(runs: DataFrame) -> DataFrame:
    """``run`` and ``code``, the log10 probability of its last byte after the
    others, for each ``run`` that the learnt texts have ``c`` times."""
    nodes = {ORDER: runs.where("c > 0").select(F.col("run").alias("node"), F.col("c").alias("n"))}
    for order in range(ORDER - 1, -1, -1):
        nodes[order] = stored(nodes[order + 1].groupBy(_ending("node", order).alias("node")).agg(
            F.sum("n").alias("n")), f"contexts-{order}")

    def contexts(order: int) -> DataFrame:
        """How many bytes each context has seen, how many different ones, and how
        often the next shorter context has seen these."""
        own = nodes[order].withColumn("shorter", _ending("node", order - 1) if order else F.lit(None).cast("long"))
        below = nodes[max(order - 1, 0)].select(F.col("node").alias("shorter"), F.col("n").alias("below"))
        return own.join(below, "shorter", "left").groupBy(F.shiftright("node", 8).alias("context")).agg(
            F.sum("n").alias("seen"), F.count("*").alias("distinct"), F.coalesce(F.sum("below"), F.lit(0)).alias("excluded"))

    longest = stored(contexts(ORDER), f"contexts-{ORDER}")
    known = runs.where("c > 0").withColumn("context", F.shiftright("run", 8)).join(longest, "context").select(
        "run", F.log10(F.col("c") / (F.col("seen") + F.col("distinct"))).alias("code"))
    left = runs.where("c = 0").select("run", F.lit(0.0).alias("code"), F.lit(False).alias("done"),
                                      F.lit(0).cast("long").alias("gone"), F.lit(0).cast("long").alias("gone_distinct"))
    fresh = F.col("distinct") - F.col("gone_distinct")
    mass = F.col("seen") - F.col("gone") + fresh
    for order in range(ORDER, -1, -1):
        table = longest if order == ORDER else contexts(order)
        step = F.when(F.col("done") | F.col("seen").isNull(), 0.0).when(
            F.col("n").isNotNull(), F.log10(F.col("n") / mass)).when(fresh > 0, F.log10(fresh / mass)).otherwise(0.0)
        left = (left.withColumn("node", _ending("run", order)).withColumn("context", F.shiftright("node", 8))
                .join(table, "context", "left").join(nodes[order], "node", "left")
                .select("run", (F.col("code") + step).alias("code"), (F.col("done") | F.col("n").isNotNull()).alias("done"),
                        F.coalesce("excluded", "gone").alias("gone"),
                        F.coalesce("distinct", "gone_distinct").alias("gone_distinct")))
    unseen = F.log10(F.greatest(F.lit(256) - F.col("gone_distinct"), F.lit(1)))
    return known.union(left.select("run", F.when(F.col("done"), F.col("code")).otherwise(F.col("code") - unseen)))


def score_texts(documents: DataFrame, learn: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``learn`` is true.

    Tokens are the words between white space, A-Z lower-cased, and one end for
    each text. Returns ``doc_id``, ``learnt_from``, ``n_tokens``, ``n_known``
    (tokens that the learnt texts have), ``train_tokens`` (their number of
    tokens), ``base_score`` (log10 probability under smoothed token frequencies)
    and ``score`` (log10 probability under the PPM model). NULL texts are empty
    and have only an end. An empty table gives an empty table.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 64
    learnt = F.coalesce(learn, F.lit(False))
    total, ends = documents.agg(F.sum(size), F.count_if(learnt)).first()
    blocks = (total or 0) // BLOCK_BYTES + 1
    texts = documents.select(
        F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).alias("block"), F.col(id_column).cast("long").alias("doc_id"),
        learnt.alias("learn"), F.col(text_column).cast("binary").alias("text"))
    by_block = texts.groupBy("block")
    parts = stored(by_block.applyInArrow(_count_block, "block long, word binary, run long, learnt long"), "block-parts")
    vocabulary = stored(parts.where("word is not null").groupBy("word").agg(F.sum("learnt").alias("c")), "vocabulary")
    runs = stored(parts.where("run is not null").groupBy("run").agg(F.sum("learnt").alias("c")), "runs")
    distinct, seen = vocabulary.agg(F.count_if(F.col("c") > 0), F.coalesce(F.sum("c"), F.lit(0))).first()
    tokens = seen + ends
    distinct += ends > 0
    codes = stored(code_runs(runs), "run-codes")
    known = parts.select("block", "word").join(vocabulary, "word").selectExpr(
        "block", "word", "cast(null as long) run", "cast(c as double) value").union(
        parts.select("block", "run").join(codes, "run").selectExpr("block", "cast(null as binary)", "run", "code"))
    end_share = (ends + 0.5) / (tokens + 1)

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        words, runs = own.filter(pc.is_valid(own["word"])), own.filter(pc.is_valid(own["run"])).sort_by("run")
        place = dict(zip(words["word"].to_pylist(), range(words.num_rows), strict=True))
        counts = np.append(words["value"].to_numpy(), ends)
        base = np.log10((counts + 0.1) / (tokens + 0.1 * (distinct + 1)))
        keys, codes = runs["run"].to_numpy(), runs["value"].to_numpy()
        rows = []
        for text in block["text"]:
            sums = np.array([1, counts[-1] > 0, base[-1], np.log10(end_share)], float)
            for piece, found in word_runs(value_bytes(text)):
                at = np.fromiter(map(place.__getitem__, piece), np.int64, len(piece))
                code = codes[np.searchsorted(keys, found)].sum() + len(at) * np.log10(1 - end_share)
                sums += len(at), np.count_nonzero(counts[at]), base[at].sum(), code
            rows.append(sums)
        sums = np.array(rows).reshape(-1, 4)
        return pa.table({
            "doc_id": block["doc_id"], "learnt_from": block["learn"], "n_tokens": sums[:, 0].astype(np.int64),
            "n_known": sums[:, 1].astype(np.int64), "train_tokens": np.full(len(sums), tokens),
            "base_score": sums[:, 2], "score": sums[:, 3]})

    return by_block.cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, learnt_from boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
