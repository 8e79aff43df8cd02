"""Message validation, the key-value store and lexicon sentiment."""

import math
import os

import pytest

from tessera.operators.kv import key_buckets, kv_get, kv_rebucket, kv_serve, kv_set, kv_upsert
from tessera.operators.messages import parse_messages
from tessera.operators.sentiment import sentiment
from tessera.sources.tables import table_scan
from tessera.workspace import unique_table_name
from tests.brute import classify_reading

PAYLOADS = [
    (b'{"field1":"a","field2":1,"field3":2,"x":1}', (None, "a", 1, 2.0)),
    (b'{"field1":"a","field2":1,"field3":null}', (None, "a", 1, None)),
    (b'{"field1":"a","field2":"12","field3":"1.5"}', (None, "a", 12, 1.5)),
    (b'{"field1":"a","field2":" -7 ","field3":" 2.5 "}', (None, "a", -7, 2.5)),
    (b'{"field1":"a","field2":-9223372036854775808,"field3":1e3}', (None, "a", -2**63, 1000.0)),
    (b'{"field1":"a","field2":1}', ("missing_field", None, None, None)),
    (b'{"field1":"a","field2":"x","field3":1}', ("bad_value", None, None, None)),
    (b'{"field1":"a","field2":1.0,"field3":1}', ("bad_value", None, None, None)),
    (b'{"field1":"a","field2":9223372036854775808,"field3":1}', ("bad_value", None, None, None)),
    (b'{"field1":1,"field2":1,"field3":1}', ("bad_value", None, None, None)),
    (b'{"field1":"a","field2":1,"field3":"inf"}', ("bad_value", None, None, None)),
    (b'{bad', ("not_object", None, None, None)),
    (b'[1]', ("not_object", None, None, None)),
    (b'null', ("not_object", None, None, None)),
    (b'', ("not_object", None, None, None)),
    (b'{"field1":"a","field2":1,"field3":1} x', ("not_object", None, None, None)),
    (b'\xff', ("not_utf8", None, None, None)),
]


def test_payload_rules(spark):
    df = spark.createDataFrame([(i, bytearray(p)) for i, (p, _) in enumerate(PAYLOADS)], "message_id long, data binary")
    got = {r.message_id: r for r in parse_messages(df).collect()}
    for i, (payload, (reason, f1, f2, f3)) in enumerate(PAYLOADS):
        r = got[i]
        assert r.reason == reason, payload
        if reason is None:
            assert (r.field1, r.field2, r.field3) == (f1, f2, f3), payload


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_rules_on_whole_tables(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    df = spark.read.parquet(os.path.join(root, folder, "reading_messages.parquet"))
    for r in parse_messages(df).collect():
        want = classify_reading(bytes(r.data))
        assert r.reason == want[0], bytes(r.data)[:80]
        if want[0] is None:
            assert (r.field1, r.field2) == want[1:3]
            assert (r.field3 == want[3]) or (r.field3 is None and want[3] is None)


def test_kv_store(spark):
    sets = spark.createDataFrame([("my-key", "my-value", 1), ("other", None, 5), ("other", "x", 3)],
                                 "key string, value string, seq long")
    store = kv_set(sets)
    newer = kv_set(spark.createDataFrame([("my-key", "newer", 2), ("other", "late", 4)],
                                         "key string, value string, seq long"), store)
    got = {r.key: (r.value, r.seq) for r in newer.collect()}
    assert got == {"my-key": ("newer", 2), "other": (None, 5)}
    requests = spark.createDataFrame([(1, "my-key"), (2, "my-key"), (3, "nope"), (4, None), (5, "other")],
                                     "request_id long, key string")
    found = {r.request_id: (r.value, r.hit) for r in kv_get(requests, newer).collect()}
    assert found == {1: ("newer", True), 2: ("newer", True), 3: (None, False), 4: (None, False),
                     5: (None, True)}


def test_kv_batches_in_any_order(spark):
    rows = [("k%d" % (i % 5), "v%d" % i, i) for i in range(40)]
    schema = "key string, value string, seq long"
    whole = {tuple(r) for r in kv_set(spark.createDataFrame(rows, schema)).collect()}
    store = None
    for part in (rows[30:], rows[:10], rows[10:30]):
        store = kv_set(spark.createDataFrame(part, schema), store)
    assert {tuple(r) for r in store.collect()} == whole


def test_sentiment_fixture(spark):
    lexicon = spark.createDataFrame([("love", 3), ("happy", 3), ("hate", -3)], "word string, weight long")
    docs = spark.createDataFrame([
        (1, "I love spending time with my friends and family. They always make me happy!"),
        (2, "I love it. I hate it."), (3, "I hate it!"), (4, "The box is here."), (5, ""), (6, None)],
        "doc_id long, text string")
    got = {r.doc_id: (r.score, r.magnitude) for r in sentiment(docs, lexicon).collect()}
    assert got[1] == pytest.approx((0.428, 0.856))
    assert got[2] == pytest.approx((0.0, 0.856))
    assert got[3] == pytest.approx((-0.428, 0.428))
    assert got[4] == (0.0, 0.0) and got[5] == (0.0, 0.0)
    assert got[6] == (None, None)


def test_sentiment_tokens_are_letter_runs(spark):
    lexicon = spark.createDataFrame([("été", 2), ("bon", 1)], "word string, weight long")
    docs = spark.createDataFrame([(1, "ÉTÉ!!! bon2bon\n\n..."), (2, "\U0001F600\U0001F600")], "doc_id long, text string")
    got = {r.doc_id: (r.score, r.magnitude) for r in sentiment(docs, lexicon).collect()}
    # sentence 1: été (2); sentence 2: bon, bon (2) -> s = 333 each
    assert got[1] == pytest.approx((0.333, 0.666))
    assert got[2] == (0.0, 0.0)
    assert not math.isnan(got[1][0])


def test_sentiment_plan_broadcasts_small_lexicon(spark, sf001):
    from tessera.plans.reviews import review_sentiment

    plan = review_sentiment(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_service_scoring_keeps_every_document(spark):
    from tessera.operators.service import score_with_service

    class MadeUpClient:
        """A made-up stand-in for a remote sentiment service, for this test."""

        def analyze(self, text):
            if "boom" in text:
                raise RuntimeError("service refused the request")
            return (0.5 if "good" in text else -0.5, float(len(text.split())))

    docs = spark.createDataFrame([(1, "good day"), (2, "bad day here"), (3, None), (4, "boom")],
                                 "doc_id long, text string").repartition(2)
    got = {r.doc_id: (r.score, r.magnitude, r.error) for r in score_with_service(docs, MadeUpClient).collect()}
    assert got[1] == (0.5, 2.0, None) and got[2] == (-0.5, 3.0, None)
    assert got[3] == (None, None, None)
    assert got[4][:2] == (None, None) and "refused" in got[4][2]


def test_kafka_rows_map_to_messages(spark):
    import datetime as dt

    from tessera.operators.messages import parse_messages
    from tessera.sources.topics import from_kafka

    # made-up rows in the shape of Spark's Kafka source
    t = dt.datetime(2026, 9, 1)
    kafka = spark.createDataFrame(
        [(bytearray(b"s1"), bytearray(b'{"field1":"a","field2":1,"field3":2}'), "readings", 0, 5, t),
         (None, bytearray(b"[1]"), "readings", 3, 5, t)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = parse_messages(from_kafka(kafka)).collect()
    assert len({r.message_id for r in got}) == 2
    assert sorted(r.reason or "" for r in got) == ["", "not_object"]
    assert {r.ordering_key for r in got} == {"s1", None}


def test_stored_kv_upserts_in_any_batch_order(spark):
    rows = [("config:global" if i % 4 == 0 else "k%d" % (i % 23), None if i % 7 == 0 else "v%d" % i, i)
            for i in range(300)]
    schema = "key string, value string, seq long"
    whole = {tuple(r) for r in kv_set(spark.createDataFrame(rows, schema)).collect()}
    table = unique_table_name("kv_test")
    for part in (rows[200:], rows[:50], rows[50:200], rows[10:20]):
        kv_upsert(spark, spark.createDataFrame(part, schema), table)
    assert {tuple(r) for r in table_scan(spark, table).drop("key_bucket").collect()} == whole
    before = kv_rebucket(spark, table, 7)
    assert (key_buckets(spark, table), key_buckets(spark, before)) == (7, 256)
    kv_upsert(spark, spark.createDataFrame([("k1", "new", 999)], schema), table)
    stored = {tuple(r)[:3]: r.key_bucket for r in table_scan(spark, table).collect()}
    assert set(stored) == {r for r in whole if r[0] != "k1"} | {("k1", "new", 999)}
    assert max(stored.values()) < 7


def test_lookups_leave_a_served_store_in_place(spark):
    sets = spark.createDataFrame([(f"k{i}", f"v{i}", i) for i in range(100)], "key string, value string, seq long")
    store = kv_serve(kv_set(sets), unique_table_name("served"))
    requests = spark.createDataFrame([(i, f"k{i * 3}") for i in range(50)], "request_id long, key string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = kv_get(requests, store)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert {r.request_id: r.value for r in found.collect()} == {
        i: f"v{i * 3}" if i * 3 < 100 else None for i in range(50)}
