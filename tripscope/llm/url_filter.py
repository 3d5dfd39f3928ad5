"""URL filter with host rules and pattern rules, found through a token index.

Each rule is filed under one literal token that every URL it fits must contain: of its
tokens, the one that the fewest URLs have. The tokens of a URL fetch its candidate rules,
and only those run their regular expression. Rules without a token are candidates for every URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything that tokens are made of: ASCII digits and letters, and all characters beyond ASCII.
_TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY = ""  # stands for the token of rules that have none; every URL has it


@dataclass(frozen=True)
class HostRule:
    """Fits a host and its subdomains where the path starts with the rule's, as in ``example.net/en/``."""

    text: str
    verdict: str

    @property
    def pattern(self) -> str:
        host, slash, path = self.text.partition("/")
        return rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}" + ("" if slash else "(?:/|$)")

    @property
    def tokens(self) -> list[str]:
        found = re.findall(f"{_TOKEN}+", self.text.translate({ord(c): c.lower() for c in _UPPER}))
        return found[:-1] if "/" in self.text and re.search(f"{_TOKEN}$", self.text) else found


@dataclass(frozen=True)
class PatternRule:
    """A regular expression over host and path, with tokens that any match contains whole."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str = "block"
    text: None = None


HOST_RULES = (
    HostRule("net/", "block"), HostRule("example.net/en/", "allow"),
    HostRule("example.com/de/", "block"), HostRule("org/fr/", "allow"),
)
#: Words in host names of sites that serve spam, gambling, adult content or unlicensed copies.
UNWANTED_HOST_WORDS = (
    "adult", "bets", "betting", "casino", "escort", "malware", "payday", "phishing", "pills", "pirate", "poker", "porn",
    "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
PATTERN_RULES = tuple(PatternRule(rf"^(?:[^/]*[^a-z0-9/])?{word}(?:[^a-z0-9]|$)", (word,)) for word in UNWANTED_HOST_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for URLs without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def judge_urls(spark: SparkSession, pages: DataFrame, host_rules=HOST_RULES, pattern_rules=PATTERN_RULES) -> DataFrame:
    """Judge every URL: the longest host rule that fits decides, else any blocking pattern, else allow.

    pages needs page_id and url; other columns are ignored. Returns page_id, host, path,
    rule (text of the host rule, NULL if none fits) and verdict, one row per input row. Of
    equally long host rules the last by text decides.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = [*host_rules, *pattern_rules]
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    table = spark.createDataFrame(
        [(k, r.text, r.pattern, r.verdict, list(r.tokens) or [_ANY]) for k, r in enumerate(rules)],
        "id int, rule string, pattern string, verdict string, tokens array<string>")
    place = F.concat("host", "path")
    addresses = pages.groupBy("host", "path").agg(F.count("*").alias("times"))
    tokens = addresses.select(
        "host", "path", "times",
        F.explode(F.array_union(F.split(F.translate(place, _UPPER, _UPPER.lower()), _GAP), F.array(F.lit(_ANY)))).alias("token"))
    ruled = table.select("id", F.explode("tokens").alias("token"))
    times = (
        tokens.join(ruled.select("token").distinct(), "token").groupBy("token").agg(F.sum("times").alias("times")))
    index = (
        ruled.join(times, "token", "left").groupBy("id")
        .agg(F.min_by("token", F.struct(F.coalesce("times", F.lit(0)), "token")).alias("token")).join(table.drop("tokens"), "id"))
    fits = (
        tokens.drop("times").join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path").agg(
            F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict"))).alias("own"),
            F.max(F.col("rule").isNull() & (F.col("verdict") == "block")).alias("unwanted")))
    return pages.join(fits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("unwanted"), "block"), F.lit("allow")).alias("verdict"))
