"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tessera.llm import simhash
from tessera.operators.components import connected_components


def brute_fingerprint(text):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over pairs within two bits; ``prints``: (id, bits)."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= 2:
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i, _ in prints}


def test_words_within_two_bits_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    near = np.concatenate([[0], 1 << np.arange(23)])
    others = words ^ (1 << 3) ^ (1 << 17)
    indexes = [simhash.codeword_index(x[:, None] ^ near).tolist() for x in (words, others)]
    assert all(set(a) & set(b) for a, b in zip(*indexes, strict=True))
    assert {len(set(a)) for a in indexes[0]} == {1, 6}


def test_keys_meet_for_all_pairs_within_two_bits():
    rng = random.Random(2)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        both = [set(simhash.golay_keys(np.array([x], np.uint64).view(np.int64))[0].tolist()) for x in (a, b)]
        assert both[0] & both[1]


def test_crowded_and_sparse_fingerprints_link_like_brute_force(spark):
    """One dense cloud that overfills its keys, random walks and loners."""
    rng = random.Random(3)
    centre, prints = rng.getrandbits(64), set()
    while len(prints) < 250:
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4]))))
    for _ in range(40):
        walk = rng.getrandbits(64)
        for _ in range(rng.randrange(5)):
            walk ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(walk)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    bits = spark.createDataFrame([(x,) for x in signed], "bits long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(bits)).collect()}
    expected = brute_groups([(x, x & (1 << 64) - 1) for x in signed])
    assert {x: roots.get(x, x) for x in signed} == expected


TEXTS = [None, "", "  \n\t ", "one", "One", "one two", "a b c", "A B\x0bC", "a b c d", "the cat sat on the mat " * 50,
         "the cat sat on the mat " * 50 + "today", "É é ÀB", "x" * 5000, "word " * 300_000]


def test_documents_match_brute_force(spark):
    rows = [(i, t, "en") for i, t in enumerate(TEXTS + TEXTS[3:10])]
    found = simhash.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    prints = [(i, brute_fingerprint(t)) for i, t, _ in rows]
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{b:016x}" for i, b in prints}
    assert {r.doc_id: r.component_id for r in found} == brute_groups(prints)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (5, "w x y z"), (None, "k l m")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5]


@pytest.mark.parametrize("links,expected", [
    ([], {}),
    ([(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (7, 7)], {5: 1, 4: 1, 3: 1, 2: 1, 1: 1, 9: 8, 8: 8}),
])
def test_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == expected
