"""Inputs on which a nearly right rule gives a wrong answer; all are made up."""

import os

import pytest

from tessera.operators.cells import newest_cells
from tessera.operators.conform import filter_positive
from tessera.operators.messages import parse_messages
from tessera.operators.reshape import rows_to_cells
from tessera.streaming.jobs import StreamPaths, lines_to_cells_stream

FIELDS = '"field1":"s","field2":1,"field3":2.5'


@pytest.mark.parametrize("text,reason", [
    ("{%s}" % FIELDS, None),
    (" {%s}\n" % FIELDS, None),
    ('{%s,"extra":1,"extra":[2]}' % FIELDS, None),
    ('{"field1":null,"field2":null,"field3":null}', None),
    ("{%s} junk }" % FIELDS, "not_object"),
    ("{%s} {}" % FIELDS, "not_object"),
    ("{%s},{}" % FIELDS, "not_object"),
    ("{%s" % FIELDS, "not_object"),
    ("{'field1':'s','field2':1,'field3':2}", "not_object"),
    ("[{%s}]" % FIELDS, "not_object"),
    ("{%s},42]" % FIELDS, "not_object"),
    ('{"field1":"s","field2":1}', "missing_field"),
    ('{"field1":"s","field2":"1\\n","field3":2.5}', "bad_value"),
])
def test_message_reasons(spark, text, reason):
    found = parse_messages(spark.createDataFrame([(bytearray(text, "utf-8"),)], "data binary")).first()
    assert found.reason == reason


def test_numbers_followed_by_a_line_feed_are_no_numbers(spark):
    rows = spark.createDataFrame([("85\n",), ("5\r\n",), ("7",)], "column_name string")
    assert [r[0] for r in filter_positive(rows, "column_name").collect()] == ["7"]


def test_rows_that_share_a_key_stay_whole(spark):
    rows = spark.createDataFrame([("k", 1, 9.0), ("k", 2, 1.0), ("k", 2, 1.0)], "row_key string, a long, b double")
    cells = rows_to_cells(rows)
    assert cells.distinct().count() == 6
    newest = {bytes(r.qualifier): bytes(r.value) for r in newest_cells(cells).collect()}
    assert (newest[b"a"], newest[b"b"]) in [(b"1", b"9.0"), (b"2", b"1.0")]
    assert cells.first().ts_micros > 1_600_000_000_000_000


def test_a_topic_without_messages_gives_no_cells(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    os.makedirs(topic)
    found = lines_to_cells_stream(spark, topic, StreamPaths(os.path.join(scratch_dir, "stream")))
    assert found.count() == 0
