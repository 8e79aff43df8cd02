"""Row-key ranges over byte keys.

Keys are BINARY and Spark orders BINARY as unsigned bytes, so ``0x7F < 0x80``
and ``row10 < row2``. A prefix becomes a half-open range ``[prefix, end)``;
plain comparisons against binary literals are pushed to the Parquet scan
(they show in ``PushedFilters``) and let row-group statistics skip data in
key-sorted files, while ``startswith`` on binary would not be pushed down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_bytes(key) -> bytes:
    if isinstance(key, str):
        return key.encode("utf-8")
    return bytes(key)


def prefix_end(prefix) -> bytes | None:
    """The smallest key above every key that starts with ``prefix``.

    Trailing 0xFF bytes are dropped and the last remaining byte is
    incremented; ``None`` means the range has no upper bound (the empty
    prefix, or a prefix of only 0xFF bytes).
    """
    p = bytearray(to_bytes(prefix))
    while p and p[-1] == 0xFF:
        p.pop()
    if not p:
        return None
    p[-1] += 1
    return bytes(p)


def prefix_range(prefix) -> tuple[bytes, bytes | None]:
    return to_bytes(prefix), prefix_end(prefix)


def binary_lit(b: bytes) -> Column:
    return F.lit(bytearray(b))


def in_range(key: Column, start, end) -> Column | None:
    """``start <= key < end``; ``end=None`` is unbounded. ``None`` when the
    range is empty (start not below end)."""
    start_b = to_bytes(start) if start is not None else b""
    end_b = to_bytes(end) if end is not None else None
    if end_b is not None and start_b >= end_b:
        return None
    cond = key >= binary_lit(start_b) if start_b else F.lit(True)
    if end_b is not None:
        cond = cond & (key < binary_lit(end_b))
    return cond


def in_any_range(key: Column, ranges: Iterable[tuple]) -> Column:
    """True when ``key`` lies in at least one half-open range."""
    conds = [c for c in (in_range(key, s, e) for s, e in ranges) if c is not None]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def has_prefix(key: Column, prefix) -> Column:
    """True when ``key`` starts with the bytes of ``prefix``."""
    start, end = prefix_range(prefix)
    return in_range(key, start, end)
