"""Cell-table operators on small hand-built tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.keys import prefix_end
from tessera.operators import cells as cellops
from tessera.operators.report import build_lines, join_lines
from tessera.sources.cellstore import CELL_SCHEMA, scan_cells, write_cells
from tessera.workspace import run_dir


def cells(spark, rows):
    return spark.createDataFrame(
        [(k if isinstance(k, bytes) else k.encode(), f, q.encode(), t, s, v.encode() if isinstance(v, str) else v)
         for k, f, q, t, s, v in rows], CELL_SCHEMA)


DEVICE_ROWS = [
    ("phone", "stats_summary", "os_build", 1, 0, "X"),      # below the range
    ("phone#", "stats_summary", "os_build", 1, 0, "A"),     # inclusive start
    ("phone#10", "stats_summary", "os_build", 1, 0, "Z"),   # older version
    ("phone#10", "stats_summary", "os_build", 2, 0, "B"),   # newest version
    ("phone#10", "stats_summary", "os_name", 3, 0, "N"),    # limit is per column
    ("phone#2", "stats_summary", "os_build", 5, 0, "Y"),    # loses the tie on seq
    ("phone#2", "stats_summary", "os_build", 5, 1, "C"),    # wins on seq
    ("phone$", "stats_summary", "os_build", 1, 0, "X"),     # exclusive end
]


def report_text(spark, rows, prefix="phone#"):
    lines = build_lines(cells(spark, rows), [prefix], "stats_summary", "os_build")
    return join_lines(lines).collect()[0]["report"]


def test_prefix_report_lines(spark):
    assert report_text(spark, DEVICE_ROWS) == (
        "Rowkey: phone#, os_build: A\nRowkey: phone#10, os_build: B\nRowkey: phone#2, os_build: C")


def test_report_fails_when_a_key_lacks_the_column(spark):
    rows = DEVICE_ROWS + [("phone#3", "stats_summary", "os_name", 1, 0, "N")]
    with pytest.raises(Exception, match="has no version of stats_summary:os_build"):
        report_text(spark, rows)


def test_report_fails_on_non_utf8_value(spark):
    rows = DEVICE_ROWS + [("phone#4", "stats_summary", "os_build", 1, 0, b"\xff")]
    with pytest.raises(Exception, match="not valid UTF-8"):
        report_text(spark, rows)


def test_report_of_nothing_is_empty_text(spark):
    assert report_text(spark, DEVICE_ROWS, prefix="tablet#") == ""


def test_value_bytes_break_full_ties(spark):
    rows = [("phone#1", "stats_summary", "os_build", 5, 1, "a"),
            ("phone#1", "stats_summary", "os_build", 5, 1, "b")]
    assert report_text(spark, rows) == "Rowkey: phone#1, os_build: b"


def test_prefix_end():
    assert prefix_end(b"phone#") == b"phone$"
    assert prefix_end(b"a\xff") == b"b"
    assert prefix_end(b"\xff\xff") is None
    assert prefix_end(b"") is None


def test_empty_prefix_selects_everything(spark):
    df = cells(spark, DEVICE_ROWS)
    assert cellops.key_prefix_scan(df, b"").count() == len(DEVICE_ROWS)


def test_prefix_ending_in_ff(spark):
    rows = [(b"a\xff", "f", "q", 1, 0, "1"), (b"a\xff\xff", "f", "q", 1, 0, "2"),
            (b"b", "f", "q", 1, 0, "3"), (b"a", "f", "q", 1, 0, "4"), (b"a\xfe", "f", "q", 1, 0, "5")]
    got = {bytes(r.row_key) for r in cellops.key_prefix_scan(cells(spark, rows), b"a\xff").collect()}
    assert got == {b"a\xff", b"a\xff\xff"}


keys = st.binary(min_size=0, max_size=4, )


@settings(max_examples=15, deadline=None)
@given(st.lists(keys, min_size=1, max_size=12), keys)
def test_prefix_scan_equals_startswith(spark, row_keys, prefix):
    rows = [(k, "f", "q", i, 0, "v") for i, k in enumerate(row_keys)]
    got = sorted(bytes(r.row_key) for r in cellops.key_prefix_scan(cells(spark, rows), prefix).collect())
    assert got == sorted(k for k in row_keys if k.startswith(prefix))


@settings(max_examples=15, deadline=None)
@given(st.lists(keys, min_size=1, max_size=12), st.lists(st.tuples(keys, keys), max_size=3))
def test_range_scan_equals_brute_force(spark, row_keys, ranges):
    rows = [(k, "f", "q", i, 0, "v") for i, k in enumerate(row_keys)]
    got = sorted(bytes(r.row_key) for r in cellops.key_range_scan(cells(spark, rows), ranges).collect())
    want = sorted(k for k in row_keys if any(s <= k < e for s, e in ranges))
    assert got == want


def test_newest_versions_counts_copies_once(spark):
    rows = [("k", "f", "q", 3, 0, "c"), ("k", "f", "q", 3, 0, "c"), ("k", "f", "q", 2, 0, "b"),
            ("k", "f", "q", 1, 0, "a"), ("k", "f", "r", 1, 0, "z")]
    got = sorted((bytes(r.qualifier), r.ts_micros) for r in cellops.newest_versions(cells(spark, rows), 2).collect())
    assert got == [(b"q", 2), (b"q", 3), (b"r", 1)]


def test_late_versions(spark):
    rows = [("k", "f", "q", 100, 1, "a"), ("k", "f", "q", 50, 2, "b"),   # late by 50
            ("k", "f", "q", 200, 3, "c"), ("k", "f", "q", 150, 4, "d")]  # late by 50
    got = sorted((r.seq, r.lag_micros) for r in cellops.late_versions(cells(spark, rows)).collect())
    assert got == [(2, 50), (4, 50)]


def test_nested_rows(spark):
    nested = cellops.nested_rows(cells(spark, DEVICE_ROWS)).collect()
    by_key = {bytes(r.row_key): {fam: {bytes(q): vs for q, vs in qs.items()} for fam, qs in r.cells.items()}
              for r in nested}
    versions = by_key[b"phone#2"]["stats_summary"][b"os_build"]
    assert [(v.ts_micros, v.seq, bytes(v.value)) for v in versions] == [(5, 1, b"C"), (5, 0, b"Y")]
    assert set(by_key[b"phone#10"]["stats_summary"]) == {b"os_build", b"os_name"}


def test_nested_rows_in_parts(spark):
    """A large key has rows of at most 7 versions that together hold them all, in order."""
    rows = [("hot", rng, f"q{i % 3}", i // 4, i % 5, f"v{i}") for rng in "fg" for i in range(40)] + DEVICE_ROWS
    parts = cellops.nested_rows(cells(spark, rows), max_versions=7).orderBy("row_key", "part").collect()
    joined = {}
    for r in parts:
        line = [(fam, bytes(q), v) for fam, columns in r.cells.items() for q, vs in columns.items() for v in vs]
        assert len(line) <= 7
        for family, qualifier, v in line:
            joined.setdefault(bytes(r.row_key), {}).setdefault(family, {}).setdefault(qualifier, []).append(v)
    whole = {bytes(r.row_key): {fam: {bytes(q): vs for q, vs in qs.items()} for fam, qs in r.cells.items()}
             for r in cellops.nested_rows(cells(spark, rows)).collect()}
    assert joined == whole and [r.part for r in parts if bytes(r.row_key) == b"hot"] == list(range(12))


def test_rewrite_of_same_write_id_adds_nothing(spark):
    target = run_dir(spark, "cells_test")
    df = cells(spark, DEVICE_ROWS)
    write_cells(df, target, "w1")
    write_cells(df, target, "w1")
    assert scan_cells(spark, target).count() == len(DEVICE_ROWS)
    write_cells(df.limit(2), target, "w2")
    assert scan_cells(spark, target).count() == len(DEVICE_ROWS) + 2


def test_key_bounds_reach_the_scan(spark, sf001):
    from tessera.plans import device

    plan = device.key_range_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(row_key" in plan and "LessThan(row_key" in plan


def test_core_operators_run_without_python(spark, sf001):
    from tessera.plans import device, readings, reviews

    for job in (device.phone_build_report, device.wide_nested_scan, readings.readings_quarantine_report,
                reviews.review_sentiment):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan, job.__name__


def test_cell_files_are_sorted_by_key(spark, sf001):
    target = run_dir(spark, "layout_test")
    write_cells(spark.read.parquet(sf001 + "/device_cells.parquet"), target, "w", partitions=3)
    rows = spark.read.parquet(target).select("_metadata.file_path", "_metadata.row_index", "row_key").collect()
    files = {}
    for row in sorted(rows):
        files.setdefault(row.file_path, []).append(bytes(row.row_key))
    assert len(files) > 3 and all(keys == sorted(keys) for keys in files.values())


def test_a_repeated_write_leaves_nothing_of_the_first(spark):
    target = run_dir(spark, "rewrite_test")
    write_cells(cells(spark, [("a", "f", "q", 1, 1, "v"), ("a", "g", "q", 1, 1, "v")]), target, "w")
    write_cells(cells(spark, [("b", "f", "q", 1, 1, "v")]), target, "other")
    write_cells(cells(spark, [("a", "f", "q", 1, 1, "v")]), target, "w")
    assert sorted((bytes(r.row_key), r.family) for r in scan_cells(spark, target).collect()) == [(b"a", "f"), (b"b", "f")]


def test_versions_that_differ_only_in_value_all_count(spark):
    from tessera.plans import device

    folder = run_dir(spark, "value_versions")
    cells(spark, [("k", "f", "q", 1, 0, v) for v in ("a", "bb", "ccc", "ccc")]).write.parquet(
        folder + "/device_cells.parquet")
    assert device.busiest_row_keys(spark, folder).first()["versions"] == 3
    assert device.cell_column_stats(spark, folder).first()["value_bytes"] == 6


def test_late_versions_across_buckets_match_one_window(spark):
    import random

    rnd = random.Random(7)
    rows = [("hot", "f", "q", rnd.randrange(1000), s, "v%d" % s) for s in range(400)]
    rows += [("cold%d" % (i % 5), "f", "q", rnd.randrange(1000), 1000 + i, "w") for i in range(50)]
    df = cells(spark, rows)
    want = []
    best = {}
    for k, f, q, t, s, v in sorted(rows, key=lambda r: r[4]):
        prior = best.get(k)
        if prior is not None and prior > t:
            want.append((k, s, prior - t))
        best[k] = t if prior is None else max(prior, t)
    for buckets in (1, 3, 7, 4096):
        got = sorted((bytes(r.row_key).decode(), r.seq, r.lag_micros)
                     for r in cellops.late_versions(df, buckets=buckets).collect())
        assert got == sorted(want), buckets


def test_nested_scan_equals_brute_force(spark, sf001):
    from tessera.plans import device

    raw = spark.read.parquet(f"{sf001}/device_cells.parquet").collect()
    want = {}
    for r in raw:
        cols = want.setdefault(bytes(r.row_key), {}).setdefault(r.family, {})
        cols.setdefault(bytes(r.qualifier), set()).add((r.ts_micros, r.seq, bytes(r.value)))
    got = {}
    for r in device.wide_nested_scan(spark, sf001).collect():
        got[bytes(r.row_key)] = {fam: {bytes(q): [(v.ts_micros, v.seq, bytes(v.value)) for v in vs]
                                       for q, vs in qs.items()} for fam, qs in r.cells.items()}
    assert set(got) == set(want)
    for key, fams in want.items():
        assert set(got[key]) == set(fams)
        for fam, qs in fams.items():
            assert set(got[key][fam]) == set(qs)
            for q, versions in qs.items():
                assert got[key][fam][q] == sorted(versions, reverse=True)


def test_no_python_in_core_job_plans(spark, sf0001):
    from tessera.plans.catalog import JOBS

    python_jobs = {"row_function_map", "row_function_flat_map", "review_positive_model"}
    for name, job in JOBS.items():
        if name in python_jobs:
            continue
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_joined_report_keeps_byte_order_across_ranges(spark):
    import random

    rnd = random.Random(11)
    keys = {b"phone#" + bytes(rnd.choice(b"0123456789aZ\xc3\xa9 ") for _ in range(rnd.randrange(1, 6)))
            for _ in range(600)}
    keys = {k for k in keys if _utf8(k)}
    rows = [(k, "stats_summary", "os_build", 1, 0, "b%d" % i) for i, k in enumerate(sorted(keys))]
    df = cells(spark, rows).repartition(6)
    want = "\n".join("Rowkey: %s, os_build: b%d" % (k.decode(), i) for i, k in enumerate(sorted(keys)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep several ranges
    try:
        got = join_lines(build_lines(df, ["phone#"], "stats_summary", "os_build")).collect()[0]["report"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want


def _utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False
