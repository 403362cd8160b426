"""URL filtering by pattern rules that are indexed by their rarest literal word.

A rule list can hold tens of thousands of patterns, and running every
regular expression on every URL would cost rules x URLs. Each rule is
therefore filed under one word that any URL it fits must contain. A URL
looks up its own words, and only the rules found there run their regular
expression. The word chosen for a rule is the one that the fewest URLs of
the table contain, so that common words such as ``com`` fetch few rules.

Pattern syntax, over the host followed by the path:

- ``||example.org/es/`` fits the host and all its subdomains, when the path
  starts with ``/es/``;
- ``^`` stands for the start, the end, or one character that is no ASCII
  letter or digit;
- ``*`` stands for any characters; everything else stands for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read_columns

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """One pattern with its verdict; ``site`` names rules that are reported by name."""

    pattern: str
    verdict: str
    site: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, written ``host/path``."""
    return UrlRule(f"||{site}", verdict, site)


# Site decisions: the longest that fits a URL decides.
SITE_RULES = (
    site_rule("org/", ALLOW),
    site_rule("example.org/es/", BLOCK),
    site_rule("example.org/en/1", BLOCK),
    site_rule("com/fr/", ALLOW),
    site_rule("com/de/", BLOCK),
)

# Words in a host or path that mark pages of no use for training, for URLs without a site decision.
TOPIC_RULES = tuple(
    UrlRule(f"^{word}^", BLOCK)
    for word in ("ads", "adult", "bets", "betting", "casino", "pills", "porn", "spam", "viagra", "xxx")
)

_WORD = re.compile(r"[a-z0-9]+")


def rule_regex(pattern: str) -> str:
    """The regular expression of a pattern, to be searched in host + path."""
    anchored = pattern.startswith("||")
    body = pattern[2:] if anchored else pattern
    special = {"*": ".*", "^": r"(?:^|$|[^A-Za-z0-9])"}
    return (r"^(?:[^/]*\.)?" if anchored else "") + "".join(special.get(c) or re.escape(c) for c in body)


def rule_words(pattern: str) -> list[str]:
    """Lower-case words that every URL fitting ``pattern`` contains as whole words.

    A word at an open end of the pattern, or beside ``*``, may continue in
    the URL and is left out.
    """
    anchored = pattern.startswith("||")
    body = pattern[2:].lower() if anchored else pattern.lower()
    found = []
    for m in _WORD.finditer(body):
        opens = body[m.start() - 1] != "*" if m.start() else anchored
        closes = m.end() < len(body) and body[m.end()] != "*"
        if opens and closes:
            found.append(m[0])
    return found


def with_url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with host (ASCII letters lower-cased) and path; both are empty for a null or a URL without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, F.regexp_replace(text, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": lowered, "path": path})


def url_words(host: Column, path: Column) -> Column:
    """The distinct lower-case words of a URL."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.concat(host, path)), F.lit("([a-z0-9]+)")))


def rarest_words(parts: DataFrame, rules: Iterable[UrlRule]) -> dict[str, str | None]:
    """For each pattern the word of it that the fewest URLs contain; None if it has no whole word.

    Only words of the rules are counted and collected, at most one count for each.
    """
    words = {r.pattern: rule_words(r.pattern) for r in rules}
    wanted = sorted({w for found in words.values() for w in found})
    counts = (
        parts.select(F.explode(url_words(F.col("host"), F.col("path"))).alias("word"))
        .where(F.col("word").isin(wanted))
        .groupBy("word")
        .count()
    )
    seen = {r["word"]: r["count"] for r in counts.collect()}
    return {p: min(found, key=lambda w: (seen.get(w, 0), w), default=None) for p, found in words.items()}


def filter_urls(
    urls: DataFrame, rules: Iterable[UrlRule], key: str = "page_id", url: str = "url", default: str = ALLOW
) -> DataFrame:
    """The verdict for every URL: columns ``key``, host, path, rule, verdict, rules_tried.

    Site rules go before topic rules, longer patterns before shorter ones;
    ``rule`` is the site rule that decided or null. A URL that no rule fits
    gets ``default``. Every row of ``urls`` gives one row, repeated rows and
    null URLs included; other columns are ignored.
    """
    rules = sorted(rules, key=lambda r: (r.site is None, -len(r.pattern), r.pattern))
    parts = with_url_parts(urls.select(F.col(key), F.col(url).alias("url")))
    filed = rarest_words(parts, rules)
    index: dict[str | None, list[int]] = {}
    for i, rule in enumerate(rules):
        index.setdefault(filed[rule.pattern], []).append(i)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(rule_regex(r.pattern), re.DOTALL) for r in rules]
        for frame in frames:
            names, verdicts, tried = [], [], []
            for target in frame["host"] + frame["path"]:
                words = {None, *_WORD.findall(target.lower())}
                candidates = sorted(i for w in words for i in index.get(w, ()))
                hit = next((n for n, i in enumerate(candidates) if compiled[i].search(target)), None)
                rule = None if hit is None else rules[candidates[hit]]
                names.append(rule.site if rule else None)
                verdicts.append(rule.verdict if rule else default)
                tried.append(len(candidates) if hit is None else hit + 1)
            yield frame.assign(rule=names, verdict=verdicts, rules_tried=tried)

    kind = urls.schema[key].dataType.simpleString()
    return parts.select(key, "host", "path").mapInPandas(
        judge, f"`{key}` {kind}, host string, path string, rule string, verdict string, rules_tried int"
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the site and topic rules for every stored page."""
    return filter_urls(read_columns(spark, root, "pages", "page_id", "url"), SITE_RULES + TOPIC_RULES)
