"""What the corpus jobs return, down to their digests, against plain Python over
small tables that the test writes. All names, numbers and insults are made up."""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, source string, lang string, text string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}
ITEM = "what is the boiling point of water at sea level in degrees"


def made_documents():
    rng = random.Random(8)
    words = ["river", "Stone", "été", "cloud", "green", "walk", "seven", "paper", "light", "idiot"]
    texts = [" ".join(rng.choice(words[:9]) for _ in range(rng.randrange(5, 60))) for _ in range(60)]
    texts += [f"{t} you idiot {t[:20]}" for t in texts[:20]]
    texts += [f"{texts[3]} {ITEM} {texts[4]}", texts[5], texts[5], None, "", "mail me@host.example or +1 (555) 010-7788"]
    docs = [(i, "web" if i % 3 else None, "en", t, len(t or "")) for i, t in enumerate(texts)]
    return [*docs, docs[7], docs[7]]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """One folder of tables with repeated rows and NULLs, and one of empty tables."""
    docs = made_documents()
    tables = {
        "documents": docs,
        "labels": [(i, 1, int("idiot" in (text or ""))) for i, _, _, text, _ in docs],
        "benchmark": [(1, ITEM), (20, "Seven idiot"), (3, None)],
        "pages": [(1, "http://WWW.example.com/en/a?b"), (2, "https://shop.example.com/en/"), (3, None), (4, "x.net/es/")],
    }
    made = {}
    for kind in ("full", "empty"):
        made[kind] = str(tmp_path_factory.mktemp(kind))
        for name, rows in tables.items():
            spark.createDataFrame(rows if kind == "full" else [], SCHEMAS[name]).coalesce(2).write.parquet(
                os.path.join(made[kind], f"{name}.parquet"))
    return made


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_leaks(spark, folders):
    expected = []
    for doc, _, _, text, _ in made_documents():
        words, hit, items = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower()), set(), set()
        for item, own in ((1, ITEM.split()), (20, ["seven", "idiot"])):
            size = min(10, len(own))
            for i in range(len(words) - size + 1):
                if any(words[i:i + size] == own[k:k + size] for k in range(len(own) - size + 1)):
                    hit.update(range(i, i + size))
                    items.add(str(item))
        expected.append((doc, len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    found = jobs.benchmark_leaks(spark, folders["full"])
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_token_index(spark, folders):
    tokenizer, start, expected = Tokenizer.from_file(jobs.tokenizer_path()), 0, []
    for doc, _, _, text, _ in sorted(made_documents(), key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    found = jobs.token_index(spark, folders["full"]).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected


def test_personal_data(spark, folders):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, folders["full"]).collect()}
    row = found[85]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 1)
    assert row.spans == "email:5:20,phone:24:41" and row.base_sha256 == digest(row.spans)
    assert all(r.spans == "" and r.base_sha256 == digest("") for i, r in found.items() if i != 85)


def test_page_verdicts(spark, folders):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_verdicts(spark, folders["full"]).collect()}
    assert found[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[2] == ("shop.example.com", "/en/", "example.com/en/", "block")
    assert found[3][:3] == found[4][:3] == ("", "", None)


def test_folds(spark, folders):
    ids = sorted(d[0] for d in made_documents())
    for job, divisor in ((jobs.toxicity_scores, 5), (jobs.language_model_scores, 10)):
        rows = sorted((r.doc_id, r.held_out) for r in job(spark, folders["full"]).collect())
        assert rows == [(i, zlib.crc32(str(i).encode()) % divisor == 0) for i in ids]


def test_pipeline(spark, folders):
    """Repeated rows and copies leave one document at most, and benchmark passages go."""
    rows = corpus_pipeline.run(spark, folders["full"]).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    texts = {r.doc_id: tokenizer.decode(r.ids[:-1]) for r in rows}
    assert texts and not any("boiling point" in text for text in texts.values())
    assert len({5, 81, 82} & texts.keys()) <= 1
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0


@pytest.mark.parametrize("job", [
    jobs.near_duplicates, jobs.token_index, jobs.benchmark_leaks, jobs.toxicity_scores, jobs.mixed_sources,
    jobs.page_verdicts, jobs.language_model_scores, jobs.personal_data_spans, jobs.filter_steps, jobs.byte_shards])
def test_empty_tables_give_no_rows(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0
