"""Cache sizes against a cache that is played through request by request."""

import random
from collections import OrderedDict

import pytest

from tessera.operators.reuse import hits_by_capacity


def played_hits(keys, capacity):
    cache, hits = OrderedDict(), 0
    for key in keys:
        hits += key in cache
        cache[key] = None
        cache.move_to_end(key)
        if len(cache) > capacity:
            cache.popitem(last=False)
    return hits


@pytest.mark.parametrize("block_bits", [4, 8])
def test_hits_equal_a_played_cache(spark, block_bits):
    rng = random.Random(block_bits)
    keys = [rng.choice(["hot", f"k{rng.randrange(9)}", f"k{rng.randrange(300)}", None]) for _ in range(1500)]
    log = spark.createDataFrame(list(enumerate(keys)), "at long, key string").repartition(5)
    asked = [k for k in keys if k is not None]
    found = hits_by_capacity(log, "key", ["at"], block_bits).orderBy("capacity").collect()
    assert [r.capacity for r in found] == [1 << i for i in range((len(set(asked)) - 1).bit_length() + 1)]
    assert [(r.requests, r.hits) for r in found] == [(len(asked), played_hits(asked, r.capacity)) for r in found]


def test_few_keys(spark):
    log = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "at long, key string")
    assert [tuple(r) for r in hits_by_capacity(log, "key", ["at"]).collect()] == [(1, 2, 1, 0.5)]
    assert hits_by_capacity(log.where("key is null"), "key", ["at"]).count() == 0
