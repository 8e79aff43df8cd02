"""Splitting UTF-8 texts into words, piece by piece so that very long texts
need little more memory than their own bytes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20


def word_pieces(text: bytes, piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` between ASCII white space, A-Z lower-cased, in
    lists of about ``piece_bytes`` bytes; no word is cut."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + piece_bytes)
        end = gap.start() if gap else len(text)
        yield text[start:end].lower().split()
        start = end


_ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def alphanumeric_pieces(text: bytes, piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The runs of ASCII letters and digits and of non-ASCII characters in
    ``text``, A-Z lower-cased, in lists of about ``piece_bytes`` bytes."""
    start = 0
    while start < len(text):
        end = min(len(text), start + piece_bytes)
        while end < len(text) and _ALPHANUMERIC[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_ALPHANUMERIC).split()
        start = end


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of the texts of
    one batch takes little memory. After the last, the worker process, which waits for
    further tasks, gives back what Arrow keeps of it."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """What runs meanwhile hands Python workers at most ``rows`` rows in a batch. Spark's
    usual 10,000 long texts take tens of MB in the executor and again in the worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def value_bytes(value) -> bytes:
    """The bytes of a binary or string Arrow value; NULL gives none."""
    return value.as_buffer().to_pybytes() if value.is_valid else b""
