"""Allow and block rules for urls, held in a trie of reversed host labels and path segments.

A rule such as ``example.org/es/`` fits its host and all subdomains, for every
path that starts with the rule's.  The rule with the longest host wins, then
the one with the longest path; of equal rules, ``block``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

DEFAULT_VERDICT = "allow"
# A trie is sent to every task; longer lists are split into tries that are applied in turn.
RULES_PER_TRIE = 500_000

LANGUAGE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class RuleTrie:
    """Nodes are ``[children, ends]``; those of paths also hold the lengths of their ends.

    ``ends`` maps the start of a last path segment to its rule.  A segment is cut
    to each length and looked up, so the number of rules at a node doesn't matter.
    """

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self.hosts: list = [{}, None]
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.translate(_LOWER).split(".")) if host else ():
                node = node[0].setdefault(label, [{}, None])
            if node[1] is None:
                node[1] = [{}, {}, set()]
            node = node[1]
            *segments, last = (slash + path).split("/")
            for segment in segments:
                node = node[0].setdefault(segment, [{}, {}, set()])
            if node[1].get(last, ("", ""))[0] != "block":
                node[1][last] = (verdict, rule)
                node[2].add(len(last))

    def match(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """Host labels and path characters of the winning rule, its verdict and the rule."""
        best, node = None, self.hosts
        segments = path.split("/")
        for depth, label in enumerate([None, *reversed(host.split("."))]):
            if label is not None:
                node = node[0].get(label)
                if node is None:
                    break
            if node[1] is not None and (found := self.longest_path(node[1], segments)):
                best = (depth, *found)
        return best

    @staticmethod
    def longest_path(node: list, segments: list[str]) -> tuple[int, str, str] | None:
        best, passed = None, 0
        for segment in segments:
            length = max((k for k in node[2] if k <= len(segment) and segment[:k] in node[1]), default=None)
            if length is not None:
                best = (passed + length, *node[1][segment[:length]])
            node = node[0].get(segment)
            if node is None:
                break
            passed += len(segment) + 1
        return best


def host_and_path(url: str | None) -> tuple[str, str]:
    """Both empty for a null url or one without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    cut = min((k for k in map(rest.find, "?#") if k >= 0), default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    return host.translate(_LOWER), slash + path


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = DEFAULT_VERDICT,
                url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; ``rule`` is null where none fits.

    Columns of these four names are replaced, all others kept.
    """
    fit_col = "_fit" + "_" * max(map(len, pages.columns))
    added = {"host": pa.string(), "path": pa.string(), "rule": pa.string(), "verdict": pa.string(),
             fit_col: pa.list_(pa.int64())}
    first = pages.drop(*added).withColumns({
        **{name: F.lit(None).cast("string") for name in ("host", "path", "rule", "verdict")},
        fit_col: F.lit(None).cast("array<long>")})
    for start in range(0, max(1, len(rules)), RULES_PER_TRIE):
        trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules[start:start + RULES_PER_TRIE]))

        def rows(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for address, rule, verdict, fit in zip(*(batch.column(c).to_pylist()
                                                         for c in (url, "rule", "verdict", fit_col))):
                    host, path = host_and_path(address)
                    found = trie.value.match(host, path) if host else None
                    if found and (fit is None or [*found[:2]] > fit):
                        fit, verdict, rule = [*found[:2]], found[2], found[3]
                    out.append((host, path, rule, verdict or default, fit))
                columns = dict(zip(batch.schema.names, batch.columns))
                columns |= {name: pa.array([row[k] for row in out], kind)
                            for k, (name, kind) in enumerate(added.items())}
                yield pa.record_batch(list(columns.values()), list(columns))

        first = first.mapInArrow(rows, first.schema)
    return first.drop(fit_col)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the language rules on the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged_urls(pages, LANGUAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
