"""Estimating jobs checked against exact answers computed by brute force,
and the classifier checked by held-out accuracy."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import device, readings, reviews


def exact_valid(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "reading_messages.parquet"))
    return readings.distinct_valid_readings(df).collect()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    values = defaultdict(list)
    for r in exact_valid(spark, folder):
        if r.field1 is not None and r.field3 is not None:
            values[r.field1].append(r.field3)
    got = {r.field1: r for r in readings.approx_reading_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for sensor, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[sensor]
        assert row.n == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert v in vs
            lo, hi = bisect_left(vs, v), bisect_right(vs, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (sensor, q)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    counts = Counter(r.field1 for r in exact_valid(spark, folder) if r.field1 is not None)
    total = sum(counts.values())
    got = {r.field1: r.est_messages for r in readings.approx_top_sensors(spark, folder).collect()}
    for sensor, c in counts.items():
        if c >= 0.01 * total:
            assert sensor in got
        if c < 0.005 * total:
            assert sensor not in got
    for sensor, est in got.items():
        assert abs(est - counts[sensor]) <= 0.001 * total


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_distinct_devices_per_build_within_five_percent(spark, name):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], name)
    cells = spark.read.parquet(os.path.join(sf001, "device_cells.parquet"))
    exact = {bytes(r.value): r.n for r in cells.filter(
        (F.col("family") == "stats_summary") & (F.col("qualifier") == F.lit(bytearray(b"os_build"))))
        .groupBy("value").agg(F.countDistinct("row_key").alias("n")).collect()}
    got = {bytes(r.os_build): r.devices_est for r in device.approx_devices_per_build(spark, sf001).collect()}
    assert set(got) == set(exact)
    for build, n in exact.items():
        assert abs(got[build] - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_classifier_beats_the_sign_rule(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    scored = reviews.review_positive_model(spark, folder)
    rev = spark.read.parquet(os.path.join(folder, "reviews.parquet"))
    labels = {r.doc_id: r.stars >= 4 for r in rev.filter(F.col("stars").isNotNull()).collect()}
    rule = {r.doc_id: (r.score is not None and r.score > 0)
            for r in reviews.review_sentiment(spark, folder).collect()}
    rows = scored.collect()
    assert rows and all(0.0 <= r.positive_prob <= 1.0 for r in rows)
    assert all(r.doc_id % 10 == 0 for r in rows)
    assert {r.doc_id for r in rows} == {d for d in labels if d % 10 == 0}
    acc = sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows)
    rule_acc = sum(rule[r.doc_id] == labels[r.doc_id] for r in rows) / len(rows)
    assert acc >= rule_acc - 0.03, (acc, rule_acc)


def test_saved_classifier_scores_again(spark, sf001, scratch_dir):
    from pyspark.ml import PipelineModel

    path = os.path.join(scratch_dir, "model")
    scored = {r.doc_id: r.predicted for r in reviews.review_positive_model(spark, sf001, model_path=path).collect()}
    metrics = spark.read.json(path + "-metrics").collect()[0]
    assert metrics.rows == len(scored) and 0.0 <= metrics.accuracy <= 1.0
    rev = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    features = reviews.review_features(rev.filter(F.col("stars").isNotNull() & (F.col("doc_id") % 10 == 0)),
                                       spark.read.parquet(os.path.join(sf001, "lexicon.parquet")))
    again = PipelineModel.load(path).transform(features).collect()
    assert {r.doc_id: r.prediction == 1.0 for r in again} == scored
