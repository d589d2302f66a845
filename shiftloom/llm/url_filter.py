"""URL allowlist and blocklist filtering using a broadcast trie of host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.tables import split_for_broadcast, store
from shiftloom.llm.tasks import Columns, broadcast, map_partitions
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCH = "struct<labels: int, path_length: int, verdict: string, rule: string>"


class RuleMatch(NamedTuple):
    """A matching rule. When several rules match, the greatest tuple takes precedence."""

    labels: int
    path_length: int
    verdict: str
    rule: str


class RuleTrie:
    """A trie of rules, keyed by host labels from right to left and then by path segments.

    A rule's path may end mid-segment: ``/en/1`` matches ``/en/123``. Each path node therefore
    indexes its rules by that final segment prefix, which is empty if the path ends in a slash.
    """

    _PATH = "/"

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], RuleMatch] = {}
        self._longest_stub = 0
        for host, path, verdict in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"rule {host}{path} has the unknown verdict {verdict!r}"
                )
            labels = host.split(".")[::-1]
            *segments, prefix = path.split("/")
            node = 0
            for token in (*labels, self._PATH, *segments):
                node = self._children.setdefault((node, token), len(self._children) + 1)
            match = RuleMatch(len(labels), len(path), verdict, host + path)
            self._rules[node, prefix] = max(
                match, self._rules.get((node, prefix), match)
            )
            self._longest_stub = max(self._longest_stub, len(prefix))

    def longest_match(self, host: str, path: str) -> RuleMatch | None:
        """Return the highest-precedence rule that matches a URL, or None."""
        return max(self._matches(host, path), default=None)

    def _matches(self, host: str, path: str) -> Iterator[RuleMatch]:
        host_node = 0
        for label in reversed(host.split(".")):
            if not (host_node := self._children.get((host_node, label))):
                return
            path_node = self._children.get((host_node, self._PATH))
            for segment in path.split("/"):
                if not path_node:
                    break
                for length in range(min(len(segment), self._longest_stub) + 1):
                    if match := self._rules.get((path_node, segment[:length])):
                        yield match
                path_node = self._children.get((path_node, segment))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://`` in ``url``, up to ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path continues up to ``?`` or ``#``. Both are empty if ``url`` is null or
    cannot be parsed.

    ``rules`` has ``host``, ``path`` (null matches any path) and ``verdict``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's. Precedence goes to the longest
    host, then the longest path, then block over allow. If nothing matches, ``rule`` is null and
    the verdict is ``default``. Rules with a null host or verdict are ignored.

    Each trie holds at most ``broadcast_bytes`` of rules. Larger rule sets take multiple passes.
    """
    url_parts = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, n), F.lit(""))
        for n in (1, 2)
    )
    urls = pages.select(F.col("page_id").cast("long"), *url_parts).toDF(
        "page_id", "host", "path"
    )
    urls = urls.withColumns(
        {"host": _ascii_lower("host"), "best": F.lit(None).cast(_MATCH)}
    )
    rules = rules.select(_ascii_lower("host"), F.coalesce("path", F.lit("")), "verdict")
    rules = rules.toDF("host", "path", "verdict").dropna().distinct()
    rule_batches = list(
        split_for_broadcast(
            rules, F.octet_length(F.concat(*rules.columns)), broadcast_bytes
        )
    )
    for rule_batch in rule_batches:
        trie = broadcast(pages.sparkSession, RuleTrie(rule_batch.collect()))
        urls = _update_best_match(urls, trie)
        if len(rule_batches) > 1:
            urls = store(urls)
            trie.destroy()
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.select("page_id", "host", "path", "best.rule", verdict)


def _update_best_match(urls: DataFrame, trie: Broadcast[RuleTrie]) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hosts = batch["host"].to_pylist()
            paths = batch["path"].to_pylist()
            matches = list(map(trie.value.longest_match, hosts, paths))
            yield {**dict(zip(batch.column_names, batch.columns)), "found": matches}

    schema = f"page_id long, host string, path string, best {_MATCH}, found {_MATCH}"
    matched = map_partitions(urls, match_batches, schema)
    return matched.withColumn("best", F.greatest("best", "found")).drop("found")


def _ascii_lower(column: str) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
