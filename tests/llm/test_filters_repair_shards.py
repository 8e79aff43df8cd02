"""Filter audits, conversation repair and shards against plain Python on small
rows; texts and turns are made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_repair, filter_audit, jobs, sharding

WORD = re.compile("[^\x20\x09-\x0d]+")


def odd_documents(rng, n):
    words = ["Un", "deux", "A", "BIG", "é🙂", "x#", "#", " ", "long" * 300]
    texts = [None, "", " \n", "Aa" * 99]
    for _ in range(n):
        own = rng.sample(words, rng.randrange(1, 6)) + [f"w{i}" for i in range(rng.choice([0, 3, 99, 200]))]
        texts.append(rng.choice([" ", "\n\t"]).join(rng.choices(own, k=rng.choice([1, 99, 100, 101, 130])) + own))
    texts += rng.choices(texts, k=n)
    ids = rng.sample(range(10 * n), len(texts) - 2) + [5, 5]
    return [(i, t, rng.choice(["en", "fr", None, ""]), rng.choice([0, 1, None]), rng.choice([0, 1])) for i, t in zip(ids, texts)]


def plain_audit(rows):
    rows = [(i, t or "", lang or "", good == 1, toxic == 1) for i, t, lang, good, toxic in rows]
    first = {}
    for i, text, *_ in rows:
        first[text] = min(i, first.get(text, i))
    failed = []
    for i, text, *_ in rows:
        words = WORD.findall(text)
        failed.append({name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": i > first[text]}.items() if bad})
    found, everywhere = {}, defaultdict(int)
    for order in permutations("ABCDE"):
        for step, name in enumerate(order):
            for part in {r[2] for r in rows}:
                own = [(f, r) for f, r in zip(failed, rows) if r[2] == part]
                before = set(order[:step])
                gone = [(f, r) for f, r in own if name in f and not f & before]
                everywhere[part, name] += len(gone)
                found[part, "".join(order), step + 1] = [
                    sum(not f & (before | {name}) for f, _ in own), len(gone),
                    sum(name in f and bool(f & before) for f, _ in own), sum(f == {name} for f, _ in own),
                    sum(r[3] for _, r in gone), sum(r[4] for _, r in gone)]
    return {key: (*counts, everywhere[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_filter_steps_match_plain_counts(spark, scratch_dir):
    rows = odd_documents(random.Random(1), 60)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    docs.select("doc_id", "text", "lang", F.lit("x").alias("part"), F.lit(1).alias("failed")).write.parquet(
        scratch_dir + "/documents.parquet")
    labels = {i: (good, toxic) for i, _, _, good, toxic in rows}
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        scratch_dir + "/labels.parquet")
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.filter_steps(spark, scratch_dir).collect()}
    assert found == plain_audit([(i, t, lang, *labels[i]) for i, t, lang, _, _ in rows])


def test_paths_through_the_lattice():
    reaching, leaving = filter_audit.paths_to_and_from(4)
    orders = [[sum(1 << f for f in order[:i]) for i in range(5)] for order in permutations(range(4))]
    assert [sum(state in order for order in orders) for state in range(16)] == [
        a * b for a, b in zip(reaching, leaving)]


def plain_cheapest(shape):
    """Try every text of edits, the cheapest and least first."""
    rows = [shape[i:i + 2] for i in range(0, len(shape), 2)]
    best = None
    for length in range(2 * len(rows) + 3):
        for edits in product("DIKR", repeat=length):
            if sum(e != "I" for e in edits) != len(rows):
                continue
            options, left = [("", 0)], iter(rows)
            for edit in edits:
                role, fault = next(left) if edit != "I" else ("", " ")
                if fault == "x" and edit != "D":
                    options = []
                cost = {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (fault == "-" and edit != "D")
                roles = {"D": [""], "K": [role]}.get(edit, ["u", "a"])
                options = [(said + r, spent + cost) for said, spent in options for r in roles]
            for said, cost in options:
                if re.fullmatch("(s?(ua)+)?", said):
                    best = min(best or (cost, "".join(edits)), (cost, "".join(edits)))
    return best


def test_repairs_are_the_cheapest():
    rng = random.Random(3)
    shapes = {"".join(rng.choice("suat ") + rng.choice("  -x") for _ in range(n)) for n in (0, 1, 2, 3) for _ in range(25)}
    for shape in shapes:
        assert conversation_repair.cheapest_edits(shape) == plain_cheapest(shape), shape


def test_conversations_are_repaired(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "assistant", "Yes"), (1, None, "system", "Be kind.\n"),
            (2, 0, None, None), (2, 0, "assistant", " \t"), (None, None, "assistant", "Good day!"),
            *[(3, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(30_000)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert found[1][1:8] == (1, 0, 1, 1, 0, 4, "KKKD")
    assert [(t.role, t.text) for t in found[1].turns] == [("system", "Be kind.\n"), ("user", "Hi."), ("assistant", "Yes")]
    assert (found[2].blank, found[2].audit, found[2].turns, found[2].gaps) == (2, "DD", [], 0)
    assert (found[None].audit, found[None].cost, found[None].gaps) == ("IK", 2, 0)
    assert found[3].cost == 0 and len(found[3].turns) == 30_000
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_are_balanced_runs(spark, shards):
    rng = random.Random(shards)
    rows = [(rng.choice([None, 7, rng.randrange(10**15)]), rng.choice([9, 10, 300, 4000]), i) for i in range(900)]
    rows += [(7, 10, 1)] * 500
    table = spark.createDataFrame(rows, "doc_id long, size long, shard int").withColumn("row", F.col("shard"))
    placed = sharding.assign_shards(table.repartition(7), shards, ["doc_id", "row"], "size").collect()
    placed.sort(key=lambda r: (r.shard, r.slot))
    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    assert [(r.doc_id, r.row) for r in placed] == [(r[0], r[2]) for r in sorted(rows, key=order)]
    held = defaultdict(list)
    for r in placed:
        held[r.shard].append(r)
    part = sum(r[1] for r in rows) / shards
    for own in held.values():
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - part) <= 4000
    assert set(held) == set(range(shards))


def test_shard_files(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "é" * (i % 9) or None) for i in range(100)], "doc_id long, text string")
    sharding.write_shards(docs, scratch_dir + "/out", 4, ["doc_id"])
    back = spark.read.parquet(scratch_dir + "/out").orderBy("shard", "slot").collect()
    assert [(r.doc_id, r.text) for r in back] == [tuple(r) for r in docs.collect()]
    assert {r.shard for r in back} == {0, 1, 2, 3}
    sharding.write_shards(docs.limit(0), scratch_dir + "/none", 4, ["doc_id"])
    sizes = docs.limit(0).select("doc_id", sharding.text_size().alias("size"))
    assert sharding.assign_shards(sizes, 4, ["doc_id"], "size").count() == 0
