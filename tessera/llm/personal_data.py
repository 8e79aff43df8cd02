"""Personal data in texts: exact rules, and more spans by weak supervision.

Four kinds of spans are found by fixed rules and always kept: e-mail addresses, IP
addresses, payment card numbers (with a valid check digit) and phone numbers in
international form. Wider patterns propose more candidates: addresses written with
``(at)``, numbers without a country code, card numbers with a typing error.

Four labelers vote on every span, for, against or not at all: the rules, the form
of the span, a gazetteer of words before it, and the characters around it.
Expectation-maximisation estimates from the votes' patterns how reliable each
labeler is, and how likely each pattern means personal data. On these estimates a
naive Bayes classifier over the votes, the kind and the length of a span is
trained, and candidates that it takes for personal data are added.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import work_root

KINDS = ("email", "ip", "card", "phone")
#: A match may start where the last one ended, or else where its run of
#: characters starts; the possessive repeats then never look at a run twice.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z.=])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){8,18}+(?![0-9A-Za-z])",
}
#: Words that announce a kind of personal data, or a number of another kind.
ANNOUNCING = {
    "email": "mail|contact|write|correo|courriel|schreib",
    "ip": "ip|host|server|address|client",
    "card": "card|visa|credit|debit|tarjeta|carte|karte",
    "phone": "phone|call|tel|fax|mobile|cell|whatsapp|llama|appel|anruf",
}
OTHER_NUMBERS = "isbn|order|invoice|version|model|page|item|pedido|commande|bestell"
VOTES = ("by_rule", "by_form", "by_words", "by_signs")
SPANS = "array<struct<kind: int, found: string, start: int, end: int, rule: boolean, before: string, after: string>>"


#: Places are summed up within blocks of so many matches, then over the blocks.
BLOCK = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(sizes: Column) -> Column:
    """For each block of ``sizes``, the sums before each of its elements."""

    def sums(values: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(values, start, lambda s, v: F.struct(
            (s["at"] + v).alias("at"), F.concat(s["before"], F.array(s["at"])).alias("before")), lambda s: s["before"])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, v: a + v)

    # Elements are looked up one by one, as every slice would copy the whole array.
    blocks = _let(sizes, lambda own: F.transform(F.sequence(F.lit(0), F.size(own) - 1, F.lit(BLOCK)), lambda first: F.transform(
        F.sequence(first, F.least(first + BLOCK, F.size(own)) - 1), lambda i: own[i])))
    return _let(blocks, lambda b: _let(sums(F.transform(b, total), F.lit(0)), lambda firsts: F.transform(
        b, lambda values, i: sums(values, firsts[i]))))


def _matches(text: Column, pattern: str, kind: Column | None, rule: bool) -> Column:
    """All matches in order, with their places in code points and the characters
    around them. These come from the gaps between matches: looking a place up in
    the text would read the text from its start for every match."""
    cut = F.struct(F.split(text, pattern, -1).alias("gaps"),
                   F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def placed(c: Column) -> Column:
        sizes = F.transform(c["found"], lambda found, i: F.length(c["gaps"][i]) + F.length(found))
        return _let(_running_sums(sizes), lambda sums: F.transform(c["found"], lambda found, i: span(
            c, found, i, sums[F.floor(i / BLOCK).cast("int")][i % BLOCK] + F.length(c["gaps"][i]))))

    def span(c: Column, found: Column, i: Column, start: Column) -> Column:
        last = F.when(i > 0, F.concat(F.right(c["gaps"][i - 1], F.lit(30)), c["found"][i - 1])).otherwise("")
        return F.struct(
            kind_of(found).alias("kind") if kind is None else kind.alias("kind"), found.alias("found"),
            start.alias("start"), (start + F.length(found)).alias("end"), F.lit(rule).alias("rule"),
            F.right(F.concat(last, c["gaps"][i]), F.lit(30)).alias("before"),
            F.left(c["gaps"][i + 1], F.lit(2)).alias("after"))

    return _let(cut, lambda c: F.when(F.size(c["found"]) > 0, placed(c)).otherwise(F.array().cast(SPANS)))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]++", "")


def kind_of(number: Column) -> Column:
    """The place in ``KINDS`` of a number that only a wide pattern found."""
    return F.when(F.length(_digits(number)) >= 13, KINDS.index("card")).otherwise(KINDS.index("phone"))


def _has_check_digit(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike(
            r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(_digits(found)).between(16, 19), _has_check_digit(_digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _overlaps(span: Column, others: Column) -> Column:
    """Whether a span overlaps any of ``others``, which are in order and apart
    from each other: only the last that starts before the span's end can."""
    before = F.aggregate(F.array(*[F.lit(1 << i) for i in range(30, -1, -1)]), F.lit(0), lambda at, step: F.when(
        (step <= F.size(others) - at) & (others[F.least(at + step, F.size(others)) - 1]["start"] < span["end"]),
        at + step).otherwise(at))
    return F.when(F.size(others) > 0, _let(before, lambda n: F.when(
        n > 0, others[n - 1]["end"] > span["start"]).otherwise(False))).otherwise(False)


def _candidates(text: Column) -> Column:
    """Spans by rule, then those that only wide patterns find."""
    none = F.array().cast(SPANS)
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    some_digits = text.rlike("[0-9][^A-Za-z]*?[0-9]")
    sure = {kind: F.when(hints.get(kind, some_digits), F.filter(
        _matches(text, RULES[kind], F.lit(i), True), lambda s: _is_valid(kind, s["found"]))).otherwise(none)
        for i, kind in enumerate(KINDS)}
    wide = F.concat(
        F.when(text.rlike(r"[(\[]at[)\]]"), _matches(text, WIDE["email"], F.lit(0), False)).otherwise(none),
        F.when(some_digits, _matches(text, WIDE["number"], None, False)).otherwise(none))
    return _let(F.struct(*[spans.alias(kind) for kind, spans in sure.items()], wide.alias("wide")), lambda b: F.concat(
        *[b[kind] for kind in KINDS],
        F.filter(b["wide"], lambda w: ~reduce(lambda x, y: x | y, [_overlaps(w, b[kind]) for kind in KINDS]))))


def _with_votes(span: Column) -> Column:
    """Add each labeler's vote (1 for, -1 against, 0 none) and the length class."""
    before, after = F.lower(span["before"]), span["after"]
    digits = F.length(_digits(span["found"]))

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    # Sixteen digits in one piece may be any number; in groups of four they look like a card.
    grouped = span["found"].rlike(r"^[0-9]{4}(?:[\x20-][0-9]{4}){3}$")
    card, phone = (span["kind"] == KINDS.index(kind) for kind in ("card", "phone"))
    form = F.when(card, vote(grouped, span["found"].rlike("[^0-9]"))).when(
        phone, vote(digits.between(9, 12) & span["found"].rlike(r"[\x20).-]"), F.lit(True))).otherwise(1)
    announced = reduce(lambda a, b: a | b, [(span["kind"] == i) & before.rlike(rf"\b(?:{ANNOUNCING[k]})")
                                            for i, k in enumerate(KINDS)])
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["rule"].alias("rule"),
        vote(span["rule"], ~span["rule"]).alias("by_rule"), form.alias("by_form"),
        vote(announced, before.rlike(rf"\b(?:{OTHER_NUMBERS})")).alias("by_words"),
        vote(before.rlike(r"[:@(]\s*$"), before.rlike(r"[$€£=/#]\s*$") | after.rlike(r"^\s?[$€£%/]")).alias("by_signs"),
        F.least(F.floor((span["end"] - span["start"]) / 4), F.lit(8)).cast("int").alias("size"))


def estimate_votes(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes means personal data.

    Expectation-maximisation with two classes and labelers that err
    independently: every round weighs the labelers by how often they agree with
    the last estimate. ``patterns`` holds how often each pattern occurs; there are
    at most three votes to the power of the number of labelers.
    """
    likely = {p: (1 + sum(v > 0 for v in p)) / (2 + sum(v != 0 for v in p)) for p in patterns}
    for _ in range(rounds):
        held = {True: 1.0, False: 1.0}
        cast: dict = {}
        for pattern, count in patterns.items():
            for side, share in ((True, likely[pattern]), (False, 1 - likely[pattern])):
                held[side] += count * share
                for labeler, vote in enumerate(pattern):
                    cast[side, labeler, vote] = cast.get((side, labeler, vote), 0.0) + count * share
        for pattern in patterns:
            odds = {side: held[side] for side in held}
            for side in odds:
                for labeler, vote in enumerate(pattern):
                    # A labeler counts as a little better than chance beforehand.
                    prior = 2.0 if (vote > 0) == side and vote else 1.0
                    odds[side] *= (cast[side, labeler, vote] + prior) / (held[side] + 4)
            likely[pattern] = odds[True] / (odds[True] + odds[False])
    return likely


def _train(spans: DataFrame) -> list[str]:
    """The sets of features (joined by ``|``) that the classifier takes for
    personal data. What is collected are sums over all spans, as few as the
    features have values."""
    features = ["kind", "size", *VOTES]
    rows = spans.groupBy(*features).count().collect()
    patterns: dict = {}
    for row in rows:
        pattern = tuple(row[v] for v in VOTES)
        patterns[pattern] = patterns.get(pattern, 0) + row["count"]
    likely = estimate_votes(patterns)
    held, seen = {True: 1.0, False: 1.0}, {}
    for row in rows:
        share = likely[tuple(row[v] for v in VOTES)]
        for side, weight in ((True, share * row["count"]), (False, (1 - share) * row["count"])):
            held[side] += weight
            for feature in features:
                seen[side, feature, row[feature]] = seen.get((side, feature, row[feature]), 0.0) + weight
    taken = []
    for row in rows:
        odds = held[True] / held[False]
        for feature in features:
            odds *= ((seen[True, feature, row[feature]] + 1) / (held[True] + 9)) / (
                (seen[False, feature, row[feature]] + 1) / (held[False] + 9))
        if odds > 1:
            taken.append("|".join(str(row[f]) for f in features))
    return taken


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, an array of ``kind`` (a place in
    ``KINDS``), ``start``, ``end`` (code points, end exclusive) and ``rule``, true
    for spans found by a fixed rule. Spans are ordered by kind and start. NULL
    texts are empty; an empty table gives an empty table."""
    work_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = rows.withColumn("spans", _candidates(F.col("text"))).select(
        "doc_id", F.transform("spans", _with_votes).alias("spans")).checkpoint()
    taken = _train(found.select(F.inline("spans")))

    def features(span: Column) -> Column:
        return F.concat_ws("|", *[span[f].cast("string") for f in ("kind", "size", *VOTES)])

    kept = F.filter("spans", lambda s: s["rule"] | features(s).isin(taken))
    return found.select("doc_id", F.array_sort(F.transform(kept, lambda s: F.struct(
        *[s[f].alias(f) for f in ("kind", "start", "end", "rule")]))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.create_map(*chain.from_iterable((F.lit(i), F.lit(kind)) for i, kind in enumerate(KINDS)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
