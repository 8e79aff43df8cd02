"""Values carried along a group's order, and accounts restored from cells."""

import random

from pyspark.sql import functions as F

from tessera.operators.ordered import SPAN_BITS, with_previous, with_running_max, with_total_before
from tessera.plans.records import account_table_restore, export_accounts, restore_accounts
from tessera.sources.cellstore import scan_cells
from tessera.workspace import read_table, unique_table_name

SPAN = 1 << SPAN_BITS


def test_previous_row_across_spans(spark):
    rnd = random.Random(5)
    rows = [(key, place, f"{key}{place}") for key in "ab"
            for place in rnd.sample(range(-5 * SPAN, 5 * SPAN), 40) + [0, SPAN - 1, SPAN, -1]]
    found = with_previous(spark.createDataFrame(rows, "k string, at long, v string"), ["k"], "at", "v", "before")
    for key in "ab":
        line = sorted(r[1:] for r in rows if r[0] == key)
        expected = [(at, v, before) for (at, v), before in zip(line, [None, *[v for _, v in line]], strict=False)]
        assert sorted(tuple(r)[1:] for r in found.filter(F.col("k") == key).collect()) == expected


def test_running_max_counts_rows_at_the_same_place(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice("ab"), rnd.choice([-SPAN, -1, 0, 1, SPAN, 3 * SPAN]), rnd.choice([None, *range(9)]))
            for _ in range(60)]
    found = with_running_max(spark.createDataFrame(rows, "k string, at long, v int"), ["k"], "at", "v", "top").collect()
    assert len(found) == len(rows)
    for row in found:
        seen = [v for k, at, v in rows if k == row.k and at <= row.at and v is not None]
        assert row.top == max(seen, default=None)


def test_total_before_over_many_files(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("id"), (F.col("id") % 5).alias("n"))
    before, amounts = 0, {r.id: r.n for r in rows.collect()}
    found = {r.id: r.before for r in with_total_before(rows, ["id"], "n", "before").collect()}
    for place in range(1000):
        assert found[place] == before
        before += amounts[place]
    assert with_total_before(rows.limit(0), ["id"], "n", "before").count() == 0


def test_accounts_come_back_with_their_newest_values(spark, odd_dir):
    rows = [r for r in read_table(spark, odd_dir, "export_rows").collect() if r.row_key and r.updated_at]
    restored = account_table_restore(spark, odd_dir).collect()
    assert sorted(r.row_key for r in restored) == sorted({r.row_key for r in rows})
    for account in restored:
        for column in ("field2", "field3", "tier", "updated_at"):
            written = [r for r in rows if r.row_key == account.row_key and r[column] is not None]
            newest = {str(r[column]) for r in written if r.updated_at == max(w.updated_at for w in written)}
            assert str(account[column]) in (newest or {"None"})


def test_exporting_accounts_again_changes_nothing(spark, scratch_dir):
    rows = spark.sql("""SELECT * FROM VALUES ('a', 1L, 1.5D, 'x', TIMESTAMP'2026-01-01 00:00:00.000001Z'),
      ('a', 2L, 2.5D, NULL, TIMESTAMP'2026-01-01 00:00:00.000001Z'), ('a', 3L, 3.5D, 'y', TIMESTAMP'2025-01-01 00:00:00Z'),
      (' A', NULL, double('NaN'), '', TIMESTAMP'1969-12-31 23:59:59.999999Z'), ('', 4L, 1D, 'z', current_timestamp()),
      ('b', 5L, 1D, 'z', NULL) AS t(row_key, field2, field3, tier, updated_at)""")
    table, seen = unique_table_name("accounts"), []
    for given in (rows, rows.orderBy(F.desc("field2"))):
        export_accounts(given, scratch_dir)
        restore_accounts(scan_cells(spark, scratch_dir), table)
        seen.append(sorted(map(str, spark.table(table).collect())))
    assert seen[0] == seen[1] and len(seen[0]) == 2
    account = spark.table(table).filter("row_key = 'a'").first()
    assert (account.field2, account.field3, account.tier) in {(1, 1.5, "x"), (2, 2.5, "x")}
