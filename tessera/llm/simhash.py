"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents link when theirs differ in two bits or
fewer. To find the links without comparing all pairs, a fingerprint is cut into
three segments. Two errors leave at least one segment untouched, and the next
segment has at most two errors: its words share a codeword of the perfect
binary Golay code (23, 12) when both decode every word within one bit of
themselves. The untouched segment and that codeword's index make a key of about
33 bits, and each fingerprint has three to eighteen keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.llm.words import small_batches, value_bytes, word_pieces
from tessera.workspace import work_root

MAX_DISTANCE = 2
#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
#: Keys with more fingerprints than this are not compared pair by pair.
PAIRWISE_FINGERPRINTS = 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of a text: a bit is set when more than half of
    the hashes of its word shingles have it; 0 for a text without words."""
    ones, total, rest = np.zeros(64, np.int64), 0, []

    def add(shingles, count):
        nonlocal total
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, count)
        for i in range(0, count, 1 << 16):
            bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
            ones[:] += bits.reshape(-1, 64).sum(0, dtype=np.uint32)
        total += count

    for words in word_pieces(text):
        rest += words
        if len(rest) >= shingle_words:
            add(map(b" ".join, zip(*(rest[i:] for i in range(shingle_words)), strict=False)),
                len(rest) - shingle_words + 1)
            rest = rest[len(rest) - shingle_words + 1:]
    if not total and rest:
        add([b" ".join(rest)], 1)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(value_bytes(text), shingle_words)
                     for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  names=["doc_id", "bits"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary"))
    return rows.mapInArrow(run, "doc_id long, bits long")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """By byte position and value: the remainder modulo the generator. By
    remainder: the error of at most three bits that causes it."""
    powers = []
    for i in range(24):
        value = 1 << i
        for j in range(i, 10, -1):
            value ^= (GENERATOR << (j - 11)) * (value >> j & 1)
        powers.append(value)
    remainders = np.zeros((3, 256), np.int64)
    for position in range(3):
        for value in range(256):
            for bit in range(8):
                remainders[position, value] ^= powers[8 * position + bit] * (value >> bit & 1)
    errors = np.zeros(2048, np.int64)
    for size in range(1, 4):
        for bits in combinations(range(23), size):
            remainder = error = 0
            for bit in bits:
                remainder ^= powers[bit]
                error |= 1 << bit
            errors[remainder] = error
    return remainders, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    remainders, errors = _golay()
    remainder = remainders[0, words & 255] ^ remainders[1, words >> 8 & 255] ^ remainders[2, words >> 16]
    return (words ^ errors[remainder]) >> 11


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of signed fingerprints, and for each key its fingerprint's place."""
    segments = [(bits >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = np.concatenate([[0], 1 << np.arange(23)])
    keys, places = [], []
    for i, exact in enumerate(segments):
        index = np.sort(codeword_index(segments[(i + 1) % 3][:, None] ^ near), axis=1)
        fresh = np.diff(index, axis=1, prepend=-1) != 0
        keys.append(((i << 22 | exact)[:, None] << 12 | index)[fresh])
        places.append(np.nonzero(fresh)[0])
    return np.concatenate(keys), np.concatenate(places)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``bits``)
    within two bits of each other, directly or through one another.

    Fingerprints that share a key are compared pair by pair up to
    ``PAIRWISE_FINGERPRINTS`` of them. The members of fuller keys are linked
    through the words one bit away from them: two fingerprints are within two
    bits exactly when they share such a word, and no word has over 65
    fingerprints near it. So the work stays in proportion to the fingerprints.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            keys, places = golay_keys(bits)
            yield pa.record_batch([pa.array(keys), pa.array(bits[places])], names=["key", "bits"])

    keys = prints.select("bits").mapInArrow(keyed, "key long, bits long")
    place = F.row_number().over(Window.partitionBy("key").orderBy("bits"))
    shared = (keys.withColumn("place", place).where(F.col("place") <= PAIRWISE_FINGERPRINTS + 1)
              .groupBy("key").agg(F.array_sort(F.collect_list("bits")).alias("members"))
              .where("size(members) > 1"))
    others = F.transform("members", lambda a: F.struct(a.alias("a"), F.filter(
        "members", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE)).alias("near")))
    pairs = (shared.where(F.size("members") <= PAIRWISE_FINGERPRINTS).select(F.inline(others))
             .select("a", F.explode("near").alias("b")))

    crowded = shared.where(F.size("members") > PAIRWISE_FINGERPRINTS).select("key")
    one_away = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.expr(f"shiftleft(1L, {i})")) for i in range(64)])
    through = (keys.join(crowded, "key", "left_semi").select("bits").distinct()
               .select("bits", F.explode(one_away).alias("middle"))
               .groupBy("middle").agg(F.min("bits").alias("a"), F.collect_set("bits").alias("near"))
               .select("a", F.explode("near").alias("b")).where("a <> b"))
    return pairs.union(through).distinct()


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are within two bits, directly or
    through others.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest doc_id of the group. NULL and
    blank texts have the fingerprint 0 and link like any other; an empty table
    gives an empty table; other columns are ignored.
    """
    work_root(documents.sparkSession)
    prints = fingerprints(documents, id_column, text_column, shingle_words).checkpoint()
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(firsts)).withColumnRenamed("node", "bits")
    placed = firsts.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(groups, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3) -> DataFrame:
    """The documents that are the first (smallest id) of their near-duplicate
    group, with all their columns. Rows that repeat an id count as one document;
    rows without an id are kept, as no group can name them."""
    groups = near_duplicate_groups(documents, id_column, text_column, shingle_words)
    first = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(id_column))
             .agg(F.count("*").alias("copies")))
    once = documents.join(first.where("copies = 1"), id_column, "left_semi")
    repeated = documents.join(first.where("copies > 1"), id_column, "left_semi").dropDuplicates([id_column])
    return once.unionByName(repeated).unionByName(documents.where(F.col(id_column).isNull()))
