"""Typed tables, defaults, required columns and CSV folders."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.schema import parse_schema, required_of
from tessera.operators.conform import conform, filter_positive
from tessera.sources.csv import csv_line_scan, csv_scan, csv_sink
from tessera.sources.tables import (
    column_set_default, insert_with_defaults, table_append, table_create, table_replace, table_scan,
)
from tessera.workspace import run_dir, unique_table_name

PEOPLE = T.StructType([T.StructField("full_name", T.StringType()), T.StructField("age", T.LongType())])


def test_required_columns(spark):
    name = unique_table_name("people")
    table_create(spark, name, PEOPLE, required=["full_name", "age"])
    table_append(spark.createDataFrame([("Ada", 36)], PEOPLE), name)
    for bad in [(None, 36), ("Ada", None)]:
        with pytest.raises(Exception, match="NULL in required column"):
            table_append(spark.createDataFrame([bad], PEOPLE), name)
    assert [tuple(r) for r in table_scan(spark, name).collect()] == [("Ada", 36)]
    with pytest.raises(Exception):
        table_create(spark, name, PEOPLE)


INVENTORY = T.StructType([T.StructField("product", T.StringType()), T.StructField("quantity", T.LongType()),
                          T.StructField("warehouse", T.StringType())])
ROWS = T.StructType(INVENTORY.fields + [T.StructField("asks_default", T.BooleanType())])


def test_defaults_apply_to_later_inserts_only(spark):
    name = unique_table_name("inventory")
    table_create(spark, name, INVENTORY)
    insert_with_defaults(spark.createDataFrame([("mixer", None, "warehouse #1", True)], ROWS), name,
                         {"quantity": "asks_default"})
    column_set_default(spark, name, "quantity", "100")
    insert_with_defaults(spark.createDataFrame([
        ("top load washer", None, "warehouse #1", True), ("dryer", 200, "warehouse #2", False),
        ("oven", 300, "warehouse #3", False), ("fridge", None, "warehouse #1", False)], ROWS), name,
        {"quantity": "asks_default"})
    spark.sql(f"INSERT INTO `{name}` (product, warehouse) VALUES ('kettle', 'warehouse #1')")
    got = {r.product: r.quantity for r in table_scan(spark, name).collect()}
    assert got == {"mixer": None, "top load washer": 100, "dryer": 200, "oven": 300, "fridge": None,
                   "kettle": 100}


def test_failed_replace_keeps_old_rows(spark):
    name = unique_table_name("replace")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table_replace(spark.createDataFrame([("a", 1), ("b", 2)], schema), name)
    bad = spark.createDataFrame([("c", 3), ("d", 4)], schema).withColumn(
        "v", F.when(F.col("k") == "d", F.raise_error("boom").cast("long")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="boom"):
        table_replace(bad, name)
    assert sorted(tuple(r) for r in table_scan(spark, name).collect()) == [("a", 1), ("b", 2)]
    table_replace(spark.createDataFrame([("c", 3)], schema), name)
    assert [tuple(r) for r in table_scan(spark, name).collect()] == [("c", 3)]


def test_schema_notations_agree():
    text = parse_schema("field1:STRING, field2:INTEGER, field3:FLOAT")
    js = parse_schema('{"fields": [{"name": "field1", "type": "STRING", "mode": "NULLABLE"},'
                      ' {"name": "field2", "type": "INTEGER"}, {"name": "field3", "type": "FLOAT"}]}')
    fields = parse_schema([("field1", "STRING"), ("field2", "INTEGER"), ("field3", "FLOAT")])
    assert text == js == fields
    assert [f.dataType for f in text.fields] == [T.StringType(), T.LongType(), T.DoubleType()]
    assert required_of(parse_schema([{"name": "a", "type": "STRING", "mode": "REQUIRED"}])) == ["a"]


def test_conform_flags_bad_values(spark):
    df = spark.createDataFrame([(" 12 ", "1e3", "2026-09-01 00:00:00"), ("1.5", "1.5d", "2026-9-1 00:00:00"),
                                (None, "NaN", None)], "a string, b string, c string")
    got = conform(df, "a:BIGINT, b:DOUBLE, c:TIMESTAMP").collect()
    assert got[0].a == 12 and got[0].b == 1000.0 and list(got[0].bad_columns) == []
    assert list(got[1].bad_columns) == ["a", "b", "c"]
    assert got[2].a is None and list(got[2].bad_columns) == []


def test_positive_filter(spark):
    # made-up CSV cells
    values = ["5", "0.5", "0", "-1", "abc", "NaN", None, "+2", " 3", "1,5", "0x10", "٥", "", "Infinity",
              "-Infinity", "1e3", "1.5d"]
    df = spark.createDataFrame([(v,) for v in values], "column_name string")
    got = [r.column_name for r in filter_positive(df, "column_name").collect()]
    assert got == ["5", "0.5", "+2", " 3", "Infinity", "1e3"]


def test_csv_round_trip_and_existing_folder(spark):
    # made-up CSV cells with quotes, commas, line feeds and spaces
    rows = [("1", None, "a,b", " x ", 'q"uote'), ("2", "", "line\nfeed", "\\N", ""),
            ("3", "  ", None, "tab\there", "end  ")]
    df = spark.createDataFrame(rows, "record_id string, station string, column_name string, "
                                     "recorded_at string, note string")
    target = run_dir(spark, "csv_test")
    csv_sink(df, target)
    back = sorted((tuple(r) for r in csv_scan(spark, target).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    with pytest.raises(Exception):
        csv_sink(df, target)
    local = target.removeprefix("file:")
    for part in os.listdir(local):
        if part.endswith(".csv"):
            with open(os.path.join(local, part)) as f:
                assert f.readline() == "record_id,station,column_name,recorded_at,note\n"


def test_published_messages_read_back_as_the_rows(spark, sf001):
    import datetime as dt
    import json

    from tessera.plans.tables import topic_rows_publish

    rows = {r.arrival_id: r for r in spark.read.parquet(f"{sf001}/arrivals.parquet").collect()}
    out = topic_rows_publish(spark, sf001).collect()
    assert len(out) == len(rows)
    for m in out:
        doc = json.loads(m.data)
        assert set(doc) == {"arrival_id", "product", "quantity", "quantity_default", "warehouse", "arrived_at"}
        r = rows[m.arrival_id]
        assert doc["arrival_id"] == m.arrival_id
        assert (doc["product"], doc["quantity"], doc["quantity_default"], doc["warehouse"]) == \
            (r.product, r.quantity, r.quantity_default, r.warehouse)
        if r.arrived_at is None:
            assert doc["arrived_at"] is None
        else:
            sent = dt.datetime.fromisoformat(doc["arrived_at"])
            assert sent.timestamp() == r.arrived_at.timestamp()


def test_command_line_runner_lists_and_runs(sf0001, scratch_dir):
    import subprocess
    import sys

    listed = subprocess.run([sys.executable, "-m", "tessera", "list"], capture_output=True, text=True, check=True)
    assert "phone_build_report" in listed.stdout
    out = os.path.join(scratch_dir, "report")
    subprocess.run([sys.executable, "-m", "tessera", "run", "phone_build_report", sf0001, out, "--format", "json"],
                   capture_output=True, text=True, check=True, timeout=600)
    assert any(name.endswith(".json") for name in os.listdir(out))


def test_omitted_column_takes_default(spark):
    name = unique_table_name("inventory2")
    table_create(spark, name, INVENTORY)
    column_set_default(spark, name, "quantity", "100")
    insert_with_defaults(spark.createDataFrame([("kettle", "warehouse #1")], "product string, warehouse string"),
                         name, {})
    assert [tuple(r) for r in table_scan(spark, name).collect()] == [("kettle", 100, "warehouse #1")]


def test_command_line_csv_copy(scratch_dir):
    import subprocess
    import sys

    source = os.path.join(scratch_dir, "in.csv")
    with open(source, "w") as f:  # made-up station records
        f.write('record_id,station,column_name\n1,a,5\n2,b,-1\n3,"c,d",0.5\n4,e,abc\n')
    target = os.path.join(scratch_dir, "out")
    subprocess.run([sys.executable, "-m", "tessera", "csv-copy", source, target],
                   capture_output=True, text=True, check=True, timeout=600)
    body = "".join(open(os.path.join(target, n)).read() for n in sorted(os.listdir(target)) if n.endswith(".csv"))
    assert '1,a,5' in body and '3,"c,d",0.5' in body and "-1" not in body and "abc" not in body


@pytest.mark.parametrize("feed", ["\n", "\r\n"])
def test_one_csv_file_in_many_tasks(spark, scratch_dir, feed):
    """Pieces of 64 bytes cut fields, quotes and records; the rows stay the same."""
    values = ["", None, 'x"y', "a,b", "two\nlines", '"\n"\n', " pad ", "é🙂", "\\N", "long " * 50]
    rows = [(str(i), values[i % 10], values[i * 7 % 11 % 10]) for i in range(300)]
    quoted = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) for row in rows]
    path = os.path.join(scratch_dir, "one.csv")
    with open(path, "w", newline="") as file:
        file.write(feed.join(["id,a,b", *quoted, ""]))
    whole = sorted(map(tuple, csv_scan(spark, path).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        pieces = csv_line_scan(spark, path).collect()
        assert spark.read.text(path).rdd.getNumPartitions() > 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r)[1:] for r in pieces) == whole and len(whole) == 300
    line, starts = 2, {}
    for row, text in zip(rows, quoted):
        starts[row[0]] = line
        line += text.count("\n") + 1
    assert {r.id: r.line_no for r in pieces} == starts
