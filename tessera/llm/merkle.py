"""Document fingerprints as Merkle trees.

A text is cut into sections (after blank lines), these into paragraphs (after
line feeds) and these into passages, which end after a word in n, r or s: after
four words on average. So a new word changes the passage it stands in and no other.
Passages are hashed, and every paragraph, section and the whole text by the hashes
of its parts. Equal roots mean equal texts; where roots differ, the branches that
differ lead to the edited paragraphs.

The fingerprint is a string: the root, then ``/`` before each section, ``.``
before each paragraph and eight hex digits for each section, paragraph and
passage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_DIGITS, DIGITS = 64, 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a NULL text counts as empty. Passages hold
    all characters of the text, white space included."""

    def short(digest: Column) -> Column:
        return F.substring(digest, 1, DIGITS)

    def parent(parts: Column) -> Column:
        return F.md5(F.array_join(parts, ""))

    def passages(paragraph: Column) -> Column:
        return F.transform(F.filter(F.split(paragraph, r"(?<=[nrs] )(?=\S)"), lambda p: p != ""), F.md5)

    def paragraph(hashes: Column) -> Column:
        own = parent(hashes)
        return F.struct(own.alias("hash"), F.concat(
            F.lit("."), short(own), F.array_join(F.transform(hashes, short), "")).alias("shown"))

    def section(paragraphs: Column) -> Column:
        own = parent(paragraphs["hash"])
        return F.struct(own.alias("hash"), F.concat(
            F.lit("/"), short(own), F.array_join(paragraphs["shown"], "")).alias("shown"))

    cut = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)"), lambda s: F.transform(
        F.transform(F.split(s, r"(?<=\n)"), passages), paragraph))
    # Bound as the one element of an array, the sections are hashed only once.
    whole = F.transform(F.array(F.transform(cut, section)), lambda s: F.concat(
        F.sha2(F.array_join(s["hash"], ""), 256), F.array_join(s["shown"], "")))
    return whole[0]


def _sections(print_: Column) -> Column:
    return F.slice(F.split(print_, "/"), 2, 1 << 30)


def _paragraphs(sections: Column) -> Column:
    """Each paragraph's hash and those of its passages. The sections' own hashes
    come among them, as paragraphs without passages."""
    return F.split(F.array_join(sections, "."), r"\.")


def _count_passages(paragraphs: Column) -> Column:
    return (F.length(F.array_join(paragraphs, "")) / DIGITS).cast("int") - F.size(paragraphs)


def _passages(paragraphs: Column) -> Column:
    own = F.array_join(F.transform(paragraphs, lambda p: F.substr(p, F.lit(DIGITS + 1))), "")
    return F.regexp_extract_all(own, F.lit("[0-9a-f]{%d}" % DIGITS), F.lit(0))


def likeness(left: Column, right: Column) -> Column:
    """The share of passages that two fingerprints have in common, from 0 to 1;
    1 for equal roots.

    The trees are compared from the top: a section or paragraph that both have is
    common with all its passages, and only what differs is looked into. Repeated
    branches count once.
    """

    def compare(a: Column, b: Column) -> Column:
        return F.array(F.struct(F.array_intersect(a, b).alias("both"), F.array_except(a, b).alias("a"),
                                F.array_except(b, a).alias("b")))

    def passages_of(sections: Column) -> Column:
        def share(paragraphs: Column) -> Column:
            known = _count_passages(paragraphs["both"]) + F.when(
                F.size(sections["both"]) > 0, _count_passages(_paragraphs(sections["both"]))).otherwise(0)
            return F.transform(compare(_passages(paragraphs["a"]), _passages(paragraphs["b"])), lambda p: F.coalesce(
                F.try_divide(2.0 * (known + F.size(p["both"])),
                             2 * (known + F.size(p["both"])) + F.size(p["a"]) + F.size(p["b"])), F.lit(0.0)))[0]

        return F.transform(compare(_paragraphs(sections["a"]), _paragraphs(sections["b"])), share)[0]

    share = F.transform(compare(_sections(left), _sections(right)), passages_of)[0]
    return F.when(F.left(left, F.lit(ROOT_DIGITS)) == F.left(right, F.lit(ROOT_DIGITS)), 1.0).otherwise(share)


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Where two fingerprints differ: an array of ``section`` and ``paragraph``,
    both counted from 0. Sections with equal hashes are not looked into."""

    pairs = F.arrays_zip(_sections(left).alias("a"), _sections(right).alias("b"))

    def differing(pair: Column, section: Column) -> Column:
        parts = F.arrays_zip(*[F.slice(F.split(F.coalesce(pair[x], F.lit("")), r"\."), 2, 1 << 30).alias(x)
                               for x in ("a", "b")])
        marked = F.transform(parts, lambda p, i: F.when(~p["a"].eqNullSafe(p["b"]), F.struct(
            section.alias("section"), i.alias("paragraph"))))
        return F.when(pair["a"].eqNullSafe(pair["b"]), F.slice(marked, 1, 0)).otherwise(
            F.filter(marked, lambda m: m.isNotNull()))

    return F.flatten(F.transform(pairs, differing))
