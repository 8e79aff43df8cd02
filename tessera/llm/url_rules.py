"""Allow and block rules for URLs, held in a trie.

A rule is a host and a path prefix, like ``example.com/en/``. It fits URLs of the
host and all its subdomains whose path starts with the rule's. The trie follows
the host's labels from the right and then the path's segments, so a URL meets
only the rules that fit it; the longest of them decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import value_bytes

#: The trie is sent to every worker, so the rules' text is bounded.
MAX_RULE_CHARS = 64 << 20
_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str) -> tuple[str, str]:
    """What follows the first ``://`` up to the path (A-Z lower-cased), and the
    path up to the query or fragment; both empty without ``://``."""
    found = _URL.search(url)
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class _Ends(dict):
    """Rules that end at a node, by the start of the segment that must follow."""

    def __init__(self) -> None:
        self.sizes: set[int] = set()

    def add(self, start: str, rule: str) -> None:
        self[start] = rule
        self.sizes.add(len(start))

    def fitting(self, segment: str) -> Iterator[str]:
        return (self[segment[:n]] for n in self.sizes if segment[:n] in self)


class RuleTrie:
    """``rules`` maps ``host/path`` to a verdict, ``allow`` or ``block``."""

    def __init__(self, rules: Mapping[str, str]):
        if sum(map(len, rules)) > MAX_RULE_CHARS:
            raise ValueError(f"the rules have over {MAX_RULE_CHARS} characters; judge URLs by parts of them")
        # A node: children by label or segment, and under None the rules that end here.
        self.hosts: dict = {}
        self.paths: dict[str, dict] = {}
        self.verdicts = dict(rules)
        for rule in rules:
            host, _, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *segments, start = path.split("/")
            node = node.setdefault(None, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault(None, _Ends()).add(start, rule)

    def longest(self, host: str, path: str) -> str | None:
        """The longest rule that fits, if any."""
        segments, best, node = path.split("/")[1:], None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            for rule in self._on_path(node.get(None), segments):
                if best is None or len(rule) > len(best):
                    best = rule
        return best

    @staticmethod
    def _on_path(node: dict | None, segments: list[str]) -> Iterator[str]:
        for segment in segments:
            if node is None:
                return
            if None in node:
                yield from node[None].fitting(segment)
            node = node.get(segment)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], otherwise: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, the deciding ``rule`` (NULL if
    none fits) and the ``verdict``, which is ``otherwise`` without a rule. A NULL
    url has an empty host and path."""
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(value_bytes(url).decode("utf-8", "replace")) for url in batch.column(1)]
            found = [trie.value.longest(host, path) for host, path in parts]
            verdicts = [trie.value.verdicts[rule] if rule else otherwise for rule in found]
            yield pa.record_batch(
                [batch.column(0), *(pa.array(x, pa.string()) for x in (
                    [h for h, _ in parts], [p for _, p in parts], found, verdicts))],
                names=["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_column).cast("long"), F.col(url_column).cast("binary"))
    return rows.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
