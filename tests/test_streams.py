"""Stream jobs give the batch result whatever the batch sizes, across a
restart from the checkpoint, and when a batch is replayed."""

import os
import time

from pyspark.sql import functions as F

from tessera.plans import lines as line_jobs
from tessera.plans import readings as reading_jobs
from tessera.sources.tables import table_append
from tessera.streaming import daily, jobs
from tessera.workspace import run_dir, unique_table_name
from tests.sql_compare import assert_same


def split_topic(spark, source, folder, parts, upto=None):
    """Copy a message table into ``folder`` as ``parts`` files written one
    after another (file order is arrival order), split by a hash of the
    message id; ``upto`` stops early. Every part must hold rows, or the
    stream would not really run in several batches."""
    df = spark.read.parquet(source)
    for i in range(parts if upto is None else upto):
        assert df.filter(F.pmod(F.xxhash64("message_id"), F.lit(parts)) == i).count() > 0
        df.filter(F.pmod(F.xxhash64("message_id"), F.lit(parts)) == i).coalesce(1) \
            .write.mode("append").parquet(folder)
        time.sleep(0.05)


def local(path):
    return path.removeprefix("file:")


def forget_commit(checkpoint, batch):
    """Remove a batch's commit marker so a restart replays that batch."""
    commits = os.path.join(local(checkpoint), "commits")
    for name in (str(batch), f".{batch}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def last_commit(checkpoint):
    commits = os.path.join(local(checkpoint), "commits")
    return max(int(n) for n in os.listdir(commits) if n.isdigit())


def test_lines_stream_in_many_batches_with_restart_and_replay(spark, sf001):
    topic = local(run_dir(spark, "line_topic"))
    src = os.path.join(sf001, "line_messages.parquet")
    split_topic(spark, src, topic, parts=4, upto=2)
    paths = jobs.StreamPaths(run_dir(spark, "lines_stream_test"))
    jobs.lines_to_cells_stream(spark, topic, paths, max_files_per_trigger=1)
    split_topic(spark, src, topic, parts=4)  # the rest arrives, plus redeliveries of the first half
    jobs.lines_to_cells_stream(spark, topic, paths, max_files_per_trigger=1)
    forget_commit(paths.checkpoint, last_commit(paths.checkpoint))  # forces a replay of the last batch
    out = jobs.lines_to_cells_stream(spark, topic, paths, max_files_per_trigger=1)
    assert_same(out, sf001, line_jobs.LINES_TO_CELLS_SQL)
    writes = [n for n in os.listdir(local(paths.output)) if n.startswith("write_id=")]
    assert len(writes) >= 4


def test_readings_table_stream_in_many_batches_with_replay(spark, sf001):
    topic = local(run_dir(spark, "reading_topic"))
    split_topic(spark, os.path.join(sf001, "reading_messages.parquet"), topic, parts=3)
    paths = jobs.StreamPaths(run_dir(spark, "readings_stream_test"))
    table = unique_table_name("readings_test")
    jobs.readings_to_table(spark, topic, table, paths, max_files_per_trigger=1)
    forget_commit(paths.checkpoint, 2)
    out = jobs.readings_to_table(spark, topic, table, paths, max_files_per_trigger=1)
    assert_same(out, sf001, reading_jobs.READINGS_STREAM_TO_TABLE_SQL)


def test_stream_into_a_table_that_holds_rows(spark, sf001):
    """Old rows stay, a replayed batch adds none, and batch appends still work.
    The messages come as a streaming DataFrame, as from a broker."""
    topic = local(run_dir(spark, "reading_topic"))
    split_topic(spark, os.path.join(sf001, "reading_messages.parquet"), topic, parts=2)
    old = spark.createDataFrame([("old", 1, 1.0)], jobs.READING_TABLE_SCHEMA)
    table = table_append(old, unique_table_name("readings_held"))
    paths = jobs.StreamPaths(run_dir(spark, "readings_held_test"))

    def run():
        messages = spark.readStream.schema(jobs.READING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(topic)
        return jobs.messages_to_table(spark, messages, table, jobs.READING_TABLE_SCHEMA, paths)

    streamed = run().filter("field1 is distinct from 'old'")
    assert_same(streamed, sf001, reading_jobs.READINGS_STREAM_TO_TABLE_SQL)
    count = spark.table(table).count()
    forget_commit(paths.checkpoint, last_commit(paths.checkpoint))
    assert run().count() == count
    table_append(old, table)
    assert spark.table(table).count() == count + 1
    assert spark.table(table).filter("field1 = 'old'").count() == 2


def test_windowed_counts_and_latest_in_many_batches(spark, sf001):
    topic = local(run_dir(spark, "reading_topic2"))
    split_topic(spark, os.path.join(sf001, "reading_messages.parquet"), topic, parts=3)
    windows = jobs.readings_windowed_counts(spark, topic, unique_table_name("w"),
                                            jobs.StreamPaths(run_dir(spark, "w_test")), max_files_per_trigger=1)
    assert_same(windows, sf001, reading_jobs.READINGS_WINDOWED_COUNTS_SQL)
    latest = jobs.readings_latest_per_sensor(spark, topic, unique_table_name("l"),
                                             jobs.StreamPaths(run_dir(spark, "l_test")), max_files_per_trigger=1)
    assert_same(latest, sf001, reading_jobs.READINGS_LATEST_PER_SENSOR_SQL)


def test_readings_to_cells_newest_per_sensor(spark, sf001):
    out = jobs.readings_to_cells(spark, os.path.join(sf001, "reading_messages.parquet"),
                                 jobs.StreamPaths(run_dir(spark, "rc_test")))
    valid = reading_jobs.distinct_valid_readings(spark.read.parquet(os.path.join(sf001, "reading_messages.parquet")))
    want = {}
    for r in valid.filter(F.col("field1").isNotNull()).collect():
        for q, v in (("field2", r.field2), ("field3", r.field3)):
            if v is None:
                continue
            key = (r.field1, q)
            ver = (r.publish_time, r.message_id)
            if key not in want or ver > want[key][0]:
                want[key] = (ver, v)
    got = {(r.row_key, r.qualifier): r.value for r in out.collect()}
    assert set(got) == set(want)
    for key, (_, v) in want.items():
        assert (float(got[key]) == v) if key[1] == "field3" else (int(got[key]) == v)


def test_stream_keeps_running_on_a_trigger(spark, sf001):
    topic = local(run_dir(spark, "line_topic_live"))
    src = os.path.join(sf001, "line_messages.parquet")
    split_topic(spark, src, topic, parts=2, upto=1)
    paths = jobs.StreamPaths(run_dir(spark, "lines_live"))
    query = jobs.lines_to_cells_stream(spark, topic, paths, every="1 second")
    try:
        query.processAllAvailable()
        split_topic(spark, src, topic, parts=2)
        query.processAllAvailable()
    finally:
        query.stop()
    out = jobs.lines_to_cells_stream(spark, topic, paths)
    assert_same(out, sf001, line_jobs.LINES_TO_CELLS_SQL)


def test_daily_table_over_many_batches(spark, sf001):
    """Restarts and replays change nothing, messages delivered again after a
    restart are only counted, and files follow the days, not the batches."""
    topic = local(run_dir(spark, "reading_topic"))
    source = os.path.join(sf001, "reading_messages.parquet")
    table, quarantine = unique_table_name("by_day"), unique_table_name("by_day_rejected")
    checkpoint = run_dir(spark, "by_day_checkpoint")

    def run():
        return daily.ingest_daily(spark, topic, table, quarantine, jobs.READING_TABLE_SCHEMA, checkpoint,
                                  max_files_per_trigger=1)

    split_topic(spark, source, topic, parts=4, upto=2)
    run()
    split_topic(spark, source, topic, parts=4)
    run()
    forget_commit(checkpoint, last_commit(checkpoint))
    found = {r.day: r for r in run().collect()}
    parts = F.pmod(F.xxhash64("message_id"), F.lit(4))
    sent = spark.read.parquet(source).select("*", F.when(parts < 2, 2).otherwise(1).alias("times"))
    expected = sent.groupBy(F.to_date("publish_time").alias("day")).agg(F.sum("times").alias("n")).collect()
    assert {day: r.delivered for day, r in found.items()} == {r.day: r.n for r in expected}
    assert_same(spark.table(table).select("field1", "field2", "field3"), sf001,
                reading_jobs.READINGS_STREAM_TO_TABLE_SQL)
    assert_same(spark.table(quarantine).select("message_id", "reason"), sf001,
                reading_jobs.READINGS_QUARANTINE_REPORT_SQL)
    assert len(spark.table(table).inputFiles()) == spark.table(table).select("day").distinct().count()
