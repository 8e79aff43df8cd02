"""Contamination, mixing, token files and toxicity on small rows that the tests
build; texts with insults are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import contamination, mixing, token_files, toxicity

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_leaks(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, found


def leak_cases():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("ab") + rng.choice(["", "c", "é"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 14, 30]))) for i in range(12)] + [(12, None), (13, "..."), (14, "Zed")]
    docs = [None, "", "--", "zed", "A-zed_B zEd"]
    for _ in range(60):
        _, item = rng.choice(items[:12])
        own = item.split()
        a = rng.randrange(len(own))
        docs.append(", ".join([text(rng.randrange(12)), *own[a:a + rng.randrange(4, 30)], text(rng.randrange(12))]))
    return items, docs


def test_leaks_match_brute_force():
    items, docs = leak_cases()
    automaton = contamination.ItemAutomaton([(i, (t or "").encode()) for i, t in items])
    for doc in docs:
        count, spans, found = automaton.matches((doc or "").encode())
        hit = {i for a, b in spans for i in range(a, b)}
        assert (count, hit, found) == brute_leaks(doc, items), doc
        left = words_of(contamination.cut_words((doc or "").encode(), spans).decode())
        assert left == [w for i, w in enumerate(words_of(doc)) if i not in hit]


def test_leaks_across_pieces_of_a_long_text():
    item = " ".join(f"w{i}" for i in range(25))
    text = ("w3 filler " * 110_000 + item + " ") * 2
    count, spans, found = contamination.ItemAutomaton([(1, item.encode())]).matches(text.encode())
    assert (count, found) == (440_050, {1})
    assert spans == [[220_000, 220_025], [440_025, 440_050]]


def test_short_items_inside_passages_across_pieces(monkeypatch):
    item = " ".join(f"w{i}" for i in range(25))
    automaton = contamination.ItemAutomaton([(1, item.encode()), (2, b"w20 w21"), (3, b"red fox")])
    text = f"a b {item} c red fox d w20 w21 e f g h".encode()
    pieces = contamination.alphanumeric_pieces
    for size in range(1, len(text)):
        monkeypatch.setattr(contamination, "alphanumeric_pieces", lambda t, size=size: pieces(t, size))
        assert automaton.matches(text) == (37, [[2, 27], [28, 30], [31, 33]], {1, 2, 3})


def test_leaked_passages_are_cut(spark):
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"Clean, {item}! " + "more words here " * 9, "x"), (2, item, "x"), (3, None, "x"), (4, "clean", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    kept = contamination.remove_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "Clean, ! " + "more words here " * 9, 3: None, 4: "clean"}
    nothing = contamination.remove_leaks(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.count() == 4


def test_parts_of_a_benchmark_find_the_same(spark):
    items, docs = leak_cases()
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*docs, docs[-1]])], "doc_id long, text string, found string")
    assert len(contamination.benchmark_parts(benchmark, part_bytes=300)) > 2
    found = {p: sorted((r.doc_id, r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, sorted(r["items"]))
                       for r in contamination.contamination(rows, benchmark, part_bytes=p).collect()) for p in (300, 1 << 20)}
    assert found[300] == found[1 << 20]
    assert found[300] == sorted((i, *brute_leaks(t, items)[:2], sorted(brute_leaks(t, items)[2]))
                                for i, t in enumerate([*docs, docs[-1]]))
    clean = {p: sorted(contamination.remove_leaks(rows, benchmark, part_bytes=p).collect(), key=str) for p in (300, 1 << 20)}
    assert clean[300] == clean[1 << 20]


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 4.5, 40.0])
def test_counts_follow_the_poisson_distribution(spark, mean):
    n = 20_000
    counts = Counter(r[0] for r in spark.range(n).select(
        mixing.poisson_count(F.lit(mean), 3, F.col("id"))).collect())
    average = sum(k * c for k, c in counts.items()) / n
    assert abs(average - mean) <= 5 * math.sqrt(mean / n)
    for k in range(int(mean) + 3):
        expected = math.exp(-mean) * mean ** k / math.factorial(k)
        assert abs(counts[k] / n - expected) <= 5 * math.sqrt(expected / n) + 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.lit(7).alias("rate"),
        F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 10 < 3, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([(None, 1.0), ("small", 2.0), ("large", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, seed=4)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    shares = Counter(r.source for r in rows)
    assert abs(len(rows) - 30_000) < 1500
    assert abs(shares["small"] / len(rows) - 0.5) < 0.02
    assert abs(shares[None] / len(rows) - 0.25) < 0.02
    assert [r.doc_id for r in rows] == [r.doc_id for r in mixing.mix_sources(docs, weights, seed=4).collect()]
    firsts = [r.doc_id for r in rows[:2000]]
    assert abs(np.mean(firsts) - 15_000) < 1500
    assert mixing.mix_sources(docs.limit(0)).count() == 0


TEXTS = [None, "", " ", "plain words", "two  spaces", "three   spaces", "line\n feed", "a \n b", "tab\t", " lead", "trail ",
         "it's we'll 12 34 --- ..", "no break  space", "x <|endoftext|> y", "é ñ 漢字 🙂", "word " * 60_000]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, scratch_dir, encoding):
    path = os.path.join(scratch_dir, "tokens")
    order = random.Random(1).sample(range(len(TEXTS)), len(TEXTS))
    docs = spark.createDataFrame([(i, TEXTS[i], 0) for i in order], "doc_id long, text string, ids int")
    token_files.write_token_files(docs.repartition(3), path, tokenizer_file(), encoding=encoding)
    rows = token_files.with_starts(token_files.with_checksums(token_files.read_token_files(spark, path)))
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows.collect()}
    tokenizer, expected, start = Tokenizer.from_file(tokenizer_file()), {}, 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected
    part = next(f for f in sorted(os.listdir(path)) if f.endswith(".parquet"))
    column = pq.ParquetFile(os.path.join(path, part)).metadata.row_group(0).column(2)
    assert any(("DICTIONARY" if encoding == "dictionary" else "DELTA") in e for e in column.encodings)
    assert column.has_offset_index


def test_pipeline_tokens_keep_the_mixed_order(spark, scratch_dir):
    ids = random.Random(3).choices(range(40), k=200)
    path = os.path.join(scratch_dir, "mixed")
    spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(3).write.parquet(path)
    mixed = spark.read.parquet(path)
    rows = corpus_pipeline.tokenize(spark, mixed, scratch_dir).orderBy("start").collect()
    in_files = mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index")
    assert [r.doc_id for r in rows] == [r.doc_id for r in in_files.collect()] != sorted(ids)


def test_starts_count_over_files_and_batches(spark, scratch_dir):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {name: spark.conf.get(name) for name in settings}
    path = os.path.join(scratch_dir, "tokens")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = spark.range(100).selectExpr("id doc_id", "repeat('a b ', cast(id % 7 as int)) text")
        token_files.write_token_files(docs, path, tokenizer_file())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    rows = token_files.with_starts(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    assert len({r.file for r in rows}) > 1
    start = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens


def test_few_texts_are_handed_over_at_once(spark, scratch_dir):
    """Each text tells how many rows came in its batch; the session's setting is as before afterwards."""
    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([str(batch.num_rows)] * batch.num_rows)],
                                  names=["doc_id", "text"])

    name, path = "spark.sql.execution.arrow.maxRecordsPerBatch", os.path.join(scratch_dir, "tokens")
    before = spark.conf.get(name)
    docs = spark.range(0, 1700, 1, 1).mapInArrow(run, "doc_id long, text string")
    token_files.write_token_files(docs, path, tokenizer_file())
    assert spark.conf.get(name) == before
    tokenizer = Tokenizer.from_file(tokenizer_file())
    sizes = Counter(int(tokenizer.decode(r.ids[:-1])) for r in spark.read.parquet(path).collect())
    assert sizes == {500: 1500, 200: 200}


def test_training_labels_are_bounded(spark):
    """Above the bound a sample is used, and labels without a document or id count for nothing."""
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 2 = 0, 'bad', 'fine') text", "id label", "'x' id")
    labels = spark.range(8000).selectExpr("nullif(id, 7) doc_id", "if(id < 4000, 1 - id % 2, 1) toxic", "'x' text")
    model = toxicity.train(docs, labels, max_rows=400)
    scores = toxicity.toxicity_scores(docs.limit(2), model).collect()
    assert [round(r.score) for r in sorted(scores)] == [1, 0]


def test_encoder_with_a_small_memory():
    encoder = token_files.ChunkEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"), remembered=6)
    for text in [*filter(None, TEXTS[:-1]), "a b c d e f g h", "a b c x y z", "a  b c x"] * 2:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = token_files.ChunkEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    encoder.encode("a word, a word. A word: word; word! word? word\nword")
    assert sorted(str(chunk).count("word") for chunk in encoder.ids if "word" in str(chunk)) == [1, 1]


def test_chunks_give_the_ids_of_the_whole_text():
    """Made-up texts of white space, marks and letters in every order."""
    encoder = token_files.ChunkEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    rng = random.Random(2)
    parts = [" ", " ", "\n", ".", ",", "'s", "'", "a", "the", "\u00e9", "\u6f22", "3", "\t", "\u00a0", "\u2003", "\r", "\x1c",
             "\x85", "!", "|", "<|endoftext|>", "B", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    ids, counts = encoder.encode_all(texts)
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_pairs_of_terms_matter(spark):
    """Made-up labels: toxic only where both words stand together."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        words = [w for w in ("insult", "group") if rng.random() < 0.5]
        rows.append((i, " ".join([*words, *(f"w{rng.randrange(50)}" for _ in range(6))]), int(len(words) == 2), i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score long")
    model = toxicity.train(docs, docs.where("doc_id < 2500"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs.where("doc_id >= 2500"), model).collect()}
    right = sum((scores[i] >= 0.5) == bool(label) for i, _, label, _ in rows[2500:])
    assert right >= 490
    kept = {r.doc_id for r in toxicity.drop_toxic(docs.where("doc_id >= 2500"), model).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}


def test_copies_of_one_text_leave_other_terms_their_weight(spark):
    """Made-up labels: one toxic text of many words is there 300 times, others are toxic by one word."""
    rng = random.Random(5)
    long = " ".join(f"rare{i}" for i in range(600))
    texts = [(" ".join([*(f"w{rng.randrange(200)}" for _ in range(12)), *["insult"] * (i % 8 == 0)]), int(i % 8 == 0))
             for i in range(1600)]
    rows = [(i, *row) for i, row in enumerate(texts + [(long, 1)] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    assert model.score(b"w1 w2 insult w3") > 0.5 > model.score(b"w1 w2 w3")


@pytest.mark.parametrize("labels,expected", [([], 0.0), ([0, 0], 0.0), ([1], 1.0), ([None, 7], 0.0)])
def test_labels_of_one_kind(spark, labels, expected):
    rows = spark.createDataFrame([(i, "a b", x) for i, x in enumerate(labels)], "doc_id long, text string, toxic int")
    model = toxicity.train(rows, rows)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    assert [round(r.score, 6) for r in toxicity.toxicity_scores(docs, model).collect()] == [expected] * 3


