"""Personal data, chat texts, Merkle fingerprints and URL rules against plain
Python. Names, numbers and turns are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm import chat, merkle, personal_data, url_rules

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_check(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and passes_check(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((personal_data.KINDS.index(kind), match.start(), match.end()))
    return found


def test_rule_spans_match_plain_rules(spark):
    rng = random.Random(4)
    parts = ["a.b", "@", "x-y", ".", "1", "255", "256", "0255", "10.0.0.1", "4539578763621486", "4539 5787 6362 1486",
             "+1 (555) 010-7788", "+", " ", "é🙂", "-", "(", ")", "\n", "_", "me@host.example", "1.2.3.4", "call"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(700)]
    texts += [None, "", "a" * 50_000, "1." * 20_000, "1" * 50_000, "a@" + "b." * 20_000, "+1" + " " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.rule]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_votes_add_spans(spark):
    """Phone numbers without a country code are added, order numbers are not."""
    rows = [f"Please call +1 (555) 010-{1000 + i} today" for i in range(200)]
    rows += [f"phone: (555) 010-{1000 + i} or" for i in range(20)] + [f"order #{10 ** 9 + i}/2 now" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert all(len(found[i]) == 1 for i in range(220))
    assert not any(found[i] for i in range(220, 320))


def test_numbers_in_one_piece_are_no_cards(spark):
    """A card number with a typing error is added where groups and words tell of a card only."""
    rows = [f"paid by card {n} today" for n in ("4539578763621486", "4539 5787 6362 1486") for _ in range(100)]
    rows += [f"number {10 ** 15 + 7 * i} of many" for i in range(20) if not passes_check(str(10 ** 15 + 7 * i))]
    rows += ["my visa card: 4539 5787 6362 1487 thanks"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: int(i < 200 or i == len(rows) - 1) for i in range(len(rows))}


def test_many_spans_in_one_text(spark):
    """More spans than one block of places holds, some of them by wide patterns only."""
    text = "é ".join(f"user{i}@mail.example or +1 (555) 010-{i:04d}, phone: (555) 011-{i:04d}" for i in range(700))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(docs).first().spans
    assert [(s.kind, s.start, s.end) for s in spans if s.rule] == plain_spans(text)
    assert {text[s.start:s.end] for s in spans if not s.rule} <= {f"(555) 011-{i:04d}" for i in range(700)}


def test_reliable_labelers_outweigh_others():
    likely = personal_data.estimate_votes({(1, 1, 0): 500, (-1, -1, 0): 500, (1, 1, -1): 100, (-1, -1, 1): 100})
    assert likely[1, 1, -1] > 0.9 and likely[-1, -1, 1] < 0.1


QUOTES = ["", "plain", "<|im_end|>", "<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\|", "<|other|>", "<~|", "a\n\nb",
          "<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n", "<|im_start|", "|im_end|>", "<", "🙂é"]


def test_conversations_read_back(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "a\nb", "<|im_end|>", "<~|"]),
             rng.choice([*QUOTES, None]), "x") for c in range(120) for t in range(rng.randrange(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, end string").repartition(5)
    formatted = chat.format_conversations(turns)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    shown = {r.conv_id: r.formatted for r in formatted.collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (
            len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert found[conv].formatted_chars == len(shown[conv])
        assert shown[conv].count("<|im_start|>") == len(own)
    assert "<|other|>" in "".join(shown.values())


def test_fingerprints(spark):
    base = "One two three four five.\nSecond paragraph is here now.\n\nNew section with words.\nLast line of it all."
    cases = [(base, base), (base, base.replace("Second", "Other")), (base, base + " "), (None, ""), ("", "x"),
             (base, "nothing in common with that text"), ("w " * 100_000, "w " * 100_000)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(cases)], "id int, a string, b string")
    prints = rows.select("id", merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    found = prints.select("id", (F.col("a") == F.col("b")).alias("equal"), merkle.likeness(F.col("a"), F.col("b")).alias(
        "near"), merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edits")).orderBy("id").collect()
    assert [r.equal for r in found] == [(a or "") == (b or "") for a, b in cases]
    assert [(e.section, e.paragraph) for e in found[1].edits] == [(0, 1)]
    assert [(e.section, e.paragraph) for e in found[2].edits] == [(1, 1)]
    assert found[0].near == found[3].near == found[6].near == 1.0 and not found[0].edits
    assert 0.5 < found[1].near < 1.0 and found[4].near == found[5].near == 0.0


def test_one_new_word_keeps_texts_alike(spark):
    text = " ".join(f"{a}{b}" for a in ("river", "stone", "cloud", "gardens", "moon") for b in range(40))
    text = " ".join(w + random.Random(w).choice(["", "s", "e", "n", "o"]) for w in text.split())
    row = spark.range(1).select(merkle.likeness(
        merkle.fingerprint(F.lit(text)), merkle.fingerprint(F.lit("New " + text))).alias("near")).first()
    assert 0.9 < row.near < 1.0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "org/a/b": "block"}


def plain_rule(host, path):
    fits = [r for r in RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return max(fits, key=len, default=None)


def test_url_rules(spark):
    rng = random.Random(7)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "com", "a.org", "com:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/es/", "/es/2#f", "/a/bc/d", "/a/b", "/a", "?q", "#en/", "//en/"]
    urls = [f"{rng.choice(['http', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "a:/b", "x://y://z"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row in url_rules.judge_urls(pages, RULES).collect():
        rest = (urls[row.page_id] or "").partition("://")[2]
        head = re.match("[^?#]*", rest)[0]
        host, slash, path = head.partition("/")
        assert (row.host, row.path) == (host.lower(), slash + path)
        assert row.rule == plain_rule(row.host, row.path)
        assert row.verdict == RULES.get(row.rule, "allow")
