"""Lines, rows and cells conversions on small hand-built tables."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.reshape import cells_to_rows, rows_to_cells, split_lines
from tessera.plans.lines import load_lines, newest_line_values
from tessera.plans.records import RECORD_COLUMNS
from tessera.sources.cellstore import CELL_SCHEMA, scan_cells
from tessera.workspace import run_dir

LINE_SCHEMA = "message_id bigint, publish_time timestamp, data binary"


def lines(spark, items):
    import datetime as dt
    base = dt.datetime(2026, 9, 1)
    return spark.createDataFrame(
        [(i, base + dt.timedelta(seconds=t), bytearray(d if isinstance(d, bytes) else d.encode()))
         for i, t, d in items], LINE_SCHEMA)


def test_split_reasons(spark):
    df = lines(spark, [(1, 0, "row1,value1"), (2, 0, "a,"), (3, 0, ",v"), (4, 0, "a"),
                       (5, 0, "a,b,c"), (6, 0, ""), (7, 0, b"k,\xff"), (8, 0, " k , v\r")])
    got = {r.message_id: (r.row_key, r.value, r.valid, r.reason) for r in split_lines(df).collect()}
    assert got[1] == ("row1", "value1", True, None)
    assert got[2] == ("a", "", True, None)
    assert got[3] == ("", "v", True, "empty_key")
    assert got[4][2:] == (False, "field_count") and got[5][2:] == (False, "field_count")
    assert got[6][2:] == (False, "field_count")
    assert got[7] == (None, None, False, "not_utf8")
    assert got[8] == (" k ", " v\r", True, None)


def test_lines_newest_value_wins(spark):
    df = lines(spark, [(1, 10, "row1,value1"), (2, 10, "row2,value2"), (3, 10, "row3,value3"),
                       (4, 20, "row1,new"), (5, 5, "row2,old"), (4, 20, "row1,new")])
    target = run_dir(spark, "lines_test")
    load_lines(df, target, "w")
    got = {r.row_key: r.value for r in newest_line_values(scan_cells(spark, target)).collect()}
    assert got == {"row1": "new", "row2": "value2", "row3": "value3"}


ROW_SCHEMA = T.StructType([T.StructField("row_key", T.StringType()), T.StructField("field2", T.LongType()),
                           T.StructField("field3", T.DoubleType())])


def test_rows_to_cells_skips_nulls_and_bad_keys(spark):
    df = spark.createDataFrame([("k1", 7, 1.5), ("k2", None, 2.0), ("k3", 1, 1e7), (None, 1, 1.0), ("", 1, 1.0)],
                               ROW_SCHEMA)
    got = sorted((bytes(r.row_key), bytes(r.qualifier), bytes(r.value)) for r in rows_to_cells(df).collect())
    assert got == [(b"k1", b"field2", b"7"), (b"k1", b"field3", b"1.5"), (b"k2", b"field3", b"2.0"),
                   (b"k3", b"field2", b"1"), (b"k3", b"field3", b"1.0E7")]
    texts = {bytes(r.value) for r in rows_to_cells(df, null_text="None").collect()}
    assert b"None" in texts


def record(spark, rows):
    return spark.createDataFrame(
        [(k.encode(), "cf", q.encode(), t, 0, v if isinstance(v, bytes) else v.encode()) for k, q, t, v in rows],
        CELL_SCHEMA)


def test_number_text_rules(spark):
    rows = [("a", "field2", 1, "+7"), ("a", "field3", 1, "1e3"),
            ("b", "field2", 1, " 12 "), ("b", "field3", 1, "inf"),
            ("c", "field2", 1, "1.5"), ("c", "field3", 1, "1.5d"),
            ("d", "field2", 1, "1_000"), ("d", "field3", 1, "0x1p3"),
            ("e", "field2", 1, ""), ("e", "field3", 1, b"\xff"),
            ("f", "field2", 1, "9223372036854775808"), ("f", "field3", 1, "NaN"),
            ("g", "field2", 2, "x"), ("g", "field2", 1, "5"), ("g", "field3", 1, "-INFINITY")]
    got = {r.field1: (r.field2, r.field3, list(r.bad))
           for r in cells_to_rows(record(spark, rows), RECORD_COLUMNS, on_error="flag").collect()}
    assert got["a"] == (7, 1000.0, [])
    assert got["b"] == (12, math.inf, [])
    assert got["c"] == (None, None, ["field2", "field3"])
    assert got["d"] == (None, None, ["field2", "field3"])
    assert got["e"] == (None, None, ["field2", "field3"])
    assert got["f"][0] is None and math.isnan(got["f"][1]) and got["f"][2] == ["field2"]
    assert got["g"] == (None, -math.inf, ["field2"])  # the bad newest value never falls back


def test_import_fails_on_missing_column(spark):
    rows = [("a", "field2", 1, "1")]
    with pytest.raises(Exception, match="missing or does not parse"):
        cells_to_rows(record(spark, rows), RECORD_COLUMNS, on_error="fail").collect()


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.text(alphabet="abc#0123456789", min_size=1, max_size=6),
                       st.tuples(st.integers(-2**63, 2**63 - 1),
                                 st.floats(allow_nan=True, allow_infinity=True)), max_size=8))
def test_rows_cells_rows_is_identity(spark, data):
    rows = [(k, a, b) for k, (a, b) in data.items()]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    back = cells_to_rows(rows_to_cells(df), RECORD_COLUMNS, key_as="row_key", on_error="fail").collect()
    got = {r.row_key: (r.field2, r.field3) for r in back}
    assert set(got) == set(data)
    for k, (a, b) in data.items():
        assert got[k][0] == a
        assert (math.isnan(b) and math.isnan(got[k][1])) or got[k][1] == b


def test_export_cells_read_back_as_numbers(spark, sf001):
    from tessera.plans.records import table_export_to_cells

    out = table_export_to_cells(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/export_rows.parquet")
    want = rows.filter(F.col("row_key").isNotNull() & (F.col("row_key") != "")) \
        .select("row_key", F.col("field2").cast("string").alias("value")).filter(F.col("value").isNotNull())
    got2 = out.filter(F.col("qualifier") == "field2").select("row_key", "value")
    assert got2.exceptAll(want).count() == 0 and want.exceptAll(got2).count() == 0
    got3 = out.filter(F.col("qualifier") == "field3").select("row_key", F.col("value").cast("double").alias("v"))
    want3 = rows.filter(F.col("row_key").isNotNull() & (F.col("row_key") != "") & F.col("field3").isNotNull()) \
        .select("row_key", F.col("field3").alias("v"))
    assert got3.exceptAll(want3).count() == 0 and want3.exceptAll(got3).count() == 0


def test_cell_put_and_transcode(spark):
    from tessera.operators.reshape import cell_put, transcode_columns

    df = spark.createDataFrame([("k1", 7), ("", 1), (None, 2), ("k2", None)], "k string, n long")
    cells = cell_put(df, "k", "n", "cf1", "column1", ts_micros=F.lit(5), seq=F.lit(1)).collect()
    assert [(bytes(c.row_key), c.family, bytes(c.qualifier), c.ts_micros, c.seq, bytes(c.value)) for c in cells] == \
        [(b"k1", "cf1", b"column1", 5, 1, b"7")]
    raw = spark.createDataFrame([(bytearray(b" 12 "), bytearray(b"1e3"), bytearray(b"\xff"))],
                                "a binary, b binary, c binary")
    got = transcode_columns(raw, {"a": "bigint", "b": "double", "c": "string"}).collect()[0]
    assert (got.a, got.b, got.c) == (12, 1000.0, None)
    back = transcode_columns(spark.createDataFrame([(1.0e7, 3)], "x double, y long"), {"x": "bytes", "y": "bytes"})
    assert [bytes(v) for v in back.collect()[0]] == [b"1.0E7", b"3"]


def test_format_rows(spark):
    from tessera.operators.report import format_rows

    df = spark.createDataFrame([("phone#1", "A"), ("phone#2", None)], "row_key string, os_build string")
    got = [r.line for r in format_rows(df, "Rowkey: {}, os_build: {}", "row_key", "os_build").collect()]
    assert got == ["Rowkey: phone#1, os_build: A", "Rowkey: phone#2, os_build: null"]


def test_export_query_to_cells(spark, sf001):
    from tessera.plans.records import export_query_to_cells

    rows = spark.read.parquet(f"{sf001}/export_rows.parquet")
    target = run_dir(spark, "query_export")
    out = export_query_to_cells(spark, "SELECT row_key, field2 FROM {src} WHERE tier = :tier", target,
                                args={"tier": "gold"}, src=rows)
    want = rows.filter((F.col("tier") == "gold") & F.col("row_key").isNotNull() & (F.col("row_key") != "")
                       & F.col("field2").isNotNull()).count()
    assert out.count() == want


def test_snapshot_failure_keeps_previous_rows(spark, scratch_dir):
    import os

    from tessera.plans.records import cells_snapshot_to_table
    from tessera.sources.tables import table_scan
    from tessera.workspace import unique_table_name

    good = record(spark, [("a", "field2", 1, "1"), ("a", "field3", 1, "1.5"),
                          ("b", "field2", 1, " 2 "), ("b", "field3", 1, "nan")])
    bad = good.unionByName(record(spark, [("b", "field2", 2, "1.5")]))  # newest field2 of b does not parse
    table = unique_table_name("records_test")
    good.write.parquet(os.path.join(scratch_dir, "good", "record_cells.parquet"))
    bad.write.parquet(os.path.join(scratch_dir, "bad", "record_cells.parquet"))
    first = sorted((r.field1, r.field2) for r in
                   cells_snapshot_to_table(spark, os.path.join(scratch_dir, "good"), table).collect())
    assert first == [("a", 1), ("b", 2)]
    with pytest.raises(Exception, match="missing or does not parse"):
        cells_snapshot_to_table(spark, os.path.join(scratch_dir, "bad"), table)
    assert sorted((r.field1, r.field2) for r in table_scan(spark, table).collect()) == first


def test_python_style_number_text(spark):
    df = spark.createDataFrame([("k3", 1, 1e7), ("k4", 2, float("nan")), ("k5", 3, 1e16), ("k6", 4, None)],
                               ROW_SCHEMA)
    got = {(bytes(r.row_key), bytes(r.qualifier)): bytes(r.value)
           for r in rows_to_cells(df, python_text=True).collect()}
    assert got[(b"k3", b"field3")] == b"10000000.0"
    assert got[(b"k4", b"field3")] == b"nan"
    assert got[(b"k5", b"field3")] == b"1e+16"
    assert (b"k6", b"field3") not in got
    assert got[(b"k3", b"field2")] == b"1"


def test_parse_messages_can_fail_on_rejects(spark):
    from tessera.operators.messages import parse_messages

    good = spark.createDataFrame([(1, bytearray(b'{"field1":"a","field2":1,"field3":1}'))], "message_id long, data binary")
    assert parse_messages(good, on_error="fail").columns == ["message_id", "data", "field1", "field2", "field3"]
    assert parse_messages(good, on_error="fail").count() == 1
    bad = good.union(spark.createDataFrame([(2, bytearray(b"[1]"))], "message_id long, data binary"))
    with pytest.raises(Exception, match="rejected message: not_object"):
        parse_messages(bad, on_error="fail").collect()
