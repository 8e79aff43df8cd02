"""Benchmark passages in documents, found with a suffix automaton.

The items' words go into one generalised suffix automaton. A document's words
run through it and the length of the longest passage that ends at each word and
also occurs in an item is tracked; from ``window_words`` on, the passage counts
as leaked. An item of fewer words leaks when it occurs whole.

A large benchmark is split into parts with an automaton each. The parts run over the
documents one after another, so that no process holds more than one of them.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.llm.sharding import assign_shards, text_size
from tessera.llm.stored import stored
from tessera.llm.words import alphanumeric_pieces, small_batches, value_bytes

WINDOW_WORDS = 10
#: About so many bytes of items share an automaton. It is built on the driver, where it
#: takes some 90 times their size, and sent to every worker, where it takes much less.
PART_BYTES = 8 << 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class _Builder:
    """A generalised suffix automaton while words are appended to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = array("i", [-1]), array("i", [0])

    def extend(self, last: int, word: bytes) -> int:
        """Append a word after state ``last`` and return the new last state."""
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def _split(self, last: int, word: bytes, old: int) -> int:
        short = self._state(dict(self.next[old]), self.length[last] + 1, self.link[old])
        self.link[old] = short
        while last != -1 and self.next[last].get(word) == old:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1


class ItemAutomaton:
    """Suffix automaton of the items' word sequences, kept in arrays: the states'
    links and lengths, and their edges in order of word numbers."""

    def __init__(self, items: list[tuple[int | None, bytes]], window_words: int = WINDOW_WORDS):
        self.window = self.shortest = window_words
        built = _Builder()
        sequences = [(item, [w for words in alphanumeric_pieces(text) for w in words]) for item, text in items]
        for _, words in sequences:
            last = 0
            for word in words:
                last = built.extend(last, word)
        self.link, self.length = built.link, built.length
        self.known = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in sequences for w in words))}
        self._name_items(sequences, built.next)

        self.first_edge, self.edge_word, self.edge_to = array("q", [0]), array("i"), array("i")
        for following in built.next:
            for word, state in sorted((self.known[w], state) for w, state in following.items()):
                self.edge_word.append(word)
                self.edge_to.append(state)
            self.first_edge.append(len(self.edge_word))
        # The nearest state above each one that tells of an item.
        self.telling = array("i", bytes(4 * len(self.link)))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.link[state]
            self.telling[state] = above if above in self.whole or above in self.items else self.telling[above]
        self.run = re.compile(rb"\x01{%d,}" % self.shortest)

    def _name_items(self, sequences: list[tuple[int | None, list[bytes]]], following: list[dict[bytes, int]]) -> None:
        """Note the items of every passage of ``window`` words, at the state that
        holds it, and those of fewer words at the state of their whole text."""
        self.items: dict[int, tuple] = {}
        self.whole: dict[int, list[tuple[int, int | None]]] = {}
        visited = array("i", [-1]) * len(self.link)
        for number, (item, words) in enumerate(sequences):
            state = 0
            for word in words:
                state = above = following[state][word]
                while self.length[above] >= self.window and visited[above] != number:
                    visited[above] = number
                    if self.length[self.link[above]] < self.window:
                        self.items[above] = (*self.items.get(above, ()), item)
                    above = self.link[above]
            if 0 < len(words) < self.window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole.setdefault(state, []).append((len(words), item))
                self.shortest = min(self.shortest, len(words))

    def _after(self, state: int, word: int) -> int:
        """The state that a word leads to, 0 if there is none."""
        end = self.first_edge[state + 1]
        edge = bisect_left(self.edge_word, word, self.first_edge[state], end)
        return self.edge_to[edge] if edge < end and self.edge_word[edge] == word else 0

    def matches(self, text: bytes) -> tuple[int, list[list[int]], set]:
        """The number of words, the leaked spans of words (start, end) in
        order, and the ids of the items they come from."""
        seen, spans, items, words = 0, [], set(), []
        for piece in alphanumeric_pieces(text):
            kept = words[len(words) - self.window + 1:] if len(words) >= self.window else words
            offset, words = seen - len(kept), kept + piece
            seen += len(piece)
            # Only runs of words that the items know can hold a leak.
            for run in self.run.finditer(bytes(map(self.known.__contains__, words))):
                self._follow(words, run.start(), run.end(), len(kept), offset, spans, items)
        return seen, spans, items

    def _follow(self, words, start, end, repeated, offset, spans, items) -> None:
        state = length = 0
        for i in range(start, end):
            word = self.known[words[i]]
            while not (after := self._after(state, word)):
                state = self.link[state]
                length = self.length[state]
            state = after
            length += 1
            if i < repeated:
                # What ends here was found with the piece before.
                continue
            found = 0
            above = state
            while above:
                if length >= self.window and above in self.items:
                    found = self.window
                    items.update(self.items[above])
                for count, item in self.whole.get(above, ()):
                    if count <= length:
                        found = max(found, count)
                        items.add(item)
                above = self.telling[above]
            if found:
                first = offset + i + 1 - found
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, offset + i + 1])


def merge_spans(left: list[list[int]], right: list[list[int]]) -> list[list[int]]:
    """Spans that cover what either list covers, in order; spans that touch become one."""
    merged: list[list[int]] = []
    for start, end in sorted([*left, *right]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def benchmark_parts(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                    part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """``item_id`` and ``text`` of a benchmark table in parts of about ``part_bytes``
    bytes. An item is never cut, so a longer one makes its part as large as itself."""
    items = benchmark.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).cast("binary").alias("text"))
    count = (items.agg(F.sum(text_size())).first()[0] or 0) // part_bytes + 1
    if count == 1:
        return [items]
    dealt = stored(assign_shards(items.withColumn("size", text_size()), count, ["item_id", "text"], "size"), "benchmark-parts")
    return [dealt.where(F.col("shard") == part).select("item_id", "text") for part in range(count)]


def _search(documents: DataFrame, place: int, benchmark: DataFrame, window_words: int, part_bytes: int,
            finish: Callable[[pa.RecordBatch, list[tuple]], pa.RecordBatch], schema) -> DataFrame:
    """What ``finish`` makes of each batch of ``documents`` and, for each text in column
    ``place``, of its number of words, leaked spans and the ids of their items."""
    found_name = "found"
    while found_name in [name.lower() for name in documents.columns]:
        found_name += "_"
    width = len(documents.columns)
    found_type = pa.struct([("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.int64()))])
    between = StructType([*documents.schema.fields, StructField(found_name, StructType([
        StructField("spans", ArrayType(ArrayType(LongType()))), StructField("items", ArrayType(LongType()))]))])

    def search(part: DataFrame, first: bool, last: bool):
        items = [(item, bytes(text or b"")) for item, text in part.collect()]
        automaton = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window_words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = [automaton.value.matches(value_bytes(text)) for text in batch.column(place)]
                if not first:
                    found = [(words, merge_spans(spans, before["spans"]), items.union(before["items"]))
                             for (words, spans, items), before in zip(found, batch.column(width).to_pylist(), strict=True)]
                own = batch.select(list(range(width)))
                yield finish(own, found) if last else own.append_column(found_name, pa.array(
                    [{"spans": spans, "items": list(items)} for _, spans, items in found], found_type))

        return run

    parts = benchmark_parts(benchmark, part_bytes=part_bytes)
    rows = documents
    for i, part in enumerate(parts[:-1]):
        rows = stored(rows.mapInArrow(search(part, i == 0, False), between), "benchmark-search")
    return rows.mapInArrow(search(parts[-1], len(parts) == 1, True), schema)


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_words``, the leaked ``spans``
    of words (end exclusive) and the ``items`` they come from. NULL and blank
    texts have no words; an empty benchmark leaks nothing; an empty table gives an
    empty table."""

    def finish(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([
            batch.column(0), pa.array([n for n, _, _ in found], pa.int64()),
            pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found],
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([list(items) for _, _, items in found], pa.list_(pa.int64()))],
            names=["doc_id", "n_words", "spans", "items"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return _search(rows, 1, benchmark, window_words, part_bytes, finish,
                   "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<long>")


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    kept, start, left = [], 0, iter(spans)
    span = next(left)
    for i, word in enumerate(_WORD.finditer(text)):
        if i == span[0]:
            kept.append(text[start:word.start()])
        if i == span[1] - 1:
            start = word.end()
            span = next(left, None)
            if span is None:
                break
    return b"".join([*kept, text[start:]])


def remove_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window_words: int = WINDOW_WORDS,
                 max_coverage: float = 0.5, part_bytes: int = PART_BYTES) -> DataFrame:
    """``documents`` with leaked passages cut out of their texts. Documents of
    which more than the share ``max_coverage`` of the words leaked are dropped.
    All other columns and clean texts stay as they are."""
    place = documents.columns.index(text_column)

    def finish(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        texts = [cut_words(value_bytes(value), spans) if value.is_valid else None
                 for value, (_, spans, _) in zip(batch.column(place), found, strict=True)]
        clean = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch.column(place).type)
        keep = pa.array([sum(b - a for a, b in spans) <= max_coverage * words for words, spans, _ in found])
        return pc.filter(batch.set_column(place, batch.schema.field(place), clean), keep)

    return _search(documents, place, benchmark, window_words, part_bytes, finish, documents.schema)
