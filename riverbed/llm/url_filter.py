"""Allow and block lists for URLs, judged by the most specific entry.

The entries form a trie: first the labels of the host from right to left, so that
an entry for ``example.net`` also covers its subdomains, then the segments of the
path. A URL walks down the trie once, whatever the number of entries, and the last
entry that it passes decides. Host depth counts before path length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import shared
from riverbed.session import load_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` ("allow" or "block") for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return f"{self.host}{self.path}"


#: Blocks one top-level domain but for its English pages, German pages of a site; allows French pages of another domain.
SITE_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


class RuleTrie:
    """Nested dictionaries; a node keeps its entries under ``None`` as {rest of the path: entry}.

    Only whole path segments are edges. What follows the last slash of an entry's
    path is a plain prefix, so ``/en`` also covers ``/english``.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.hosts: dict = {}
        for rule in rules:
            if rule.verdict not in ("allow", "block"):
                raise ValueError(f"verdict must be allow or block: {rule}")
            node = self.hosts
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})          # no host label contains a slash
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            entries = node.setdefault(None, {})
            if rest not in entries or rule.verdict == "block":
                entries[rest] = (str(rule), rule.verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The (entry, verdict) that fits best, or None."""
        found, node = None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found = self._match_path(node["/"], path) or found
        return found

    @staticmethod
    def _match_path(node: dict, path: str) -> tuple[str, str] | None:
        found, at = None, 0
        while node is not None:
            fits = [rest for rest in node.get(None, ()) if path.startswith(rest, at)]
            if fits:
                found = node[None][max(fits, key=len)]
            end = path.find("/", at)
            node, at = (node.get(path[at:end]), end + 1) if end >= 0 else (None, at)
        return found


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; '' if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(urls: DataFrame, rules: Iterable[UrlRule], *, default: str = "allow",
                url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """One row per input row: id, host, path, the deciding ``rule`` (NULL if none) and the ``verdict``.

    The rules are a list in the caller's memory, so the trie sent to the executors is as
    small as that list. Of two entries for the same host and path, the blocking one holds.
    A NULL URL or one without ``://`` has an empty host and path and gets ``default``.
    An empty table gives no rows; other columns, whatever their names, are not read.
    """
    trie = shared(urls.sparkSession, RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match = trie().match
        for hosts, paths in batches:
            yield pd.DataFrame([match(h, p) or (None, default) for h, p in zip(hosts, paths)],
                               columns=["rule", "verdict"])

    parts = urls.select(F.col(id_col), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    return (parts.withColumn("judged", judge("host", "path"))
            .select(id_col, "host", "path", "judged.rule", "judged.verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL, under ``SITE_RULES``."""
    return filter_urls(load_table(spark, data_dir, "pages"), SITE_RULES)
