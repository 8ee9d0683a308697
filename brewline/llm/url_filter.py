"""Judge URLs by pattern rules, running only the rules that a URL's own tokens call for.

Each rule is compiled to one regular expression and indexed by its rarest
literal token, rarity being measured over the URLs themselves.  A URL looks up
its tokens in that index and runs the expressions it finds, usually none.  The
index is a constant of the plan, so the pages are neither shuffled nor joined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = r"[^./:?#&=\-_%]+"
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Matches a host and a path that a line feed joins; a host never holds a slash."""
        return rf"^(?:[^/]*\.)?{re.escape(self.host)}\n{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Whole tokens of every URL that the rule fits (the path's last one may go on)."""
        path = re.findall(TOKEN, self.path)
        if path and re.search(TOKEN + "$", self.path):
            path.pop()
        return re.findall(TOKEN, self.host) + path


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def _tokens() -> Column:
    return F.array_distinct(F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(f"({TOKEN})"), 1))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``pages`` (page_id, url) with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides (of equally long ones, the first in text
    order); where none fits, ``rule`` is null and the verdict is ``default``.  A
    URL that is null or has no ``://`` has an empty host and path and fits no
    rule.  Every row is judged on its own, so repeated rows stay repeated.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the index in the plan is meant for {MAX_RULES}")
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    wanted = sorted({t for r in rules for t in r.tokens})
    seen = parts.select(F.explode(F.array_intersect(_tokens(), F.array(*map(F.lit, wanted)))).alias("token"))
    counts = {r.token: r["count"] for r in seen.groupBy("token").count().collect()}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), []).append(rule)

    entry = lambda r: F.struct(F.lit(len(r.text)).alias("length"), F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"))
    lookup = F.create_map(*(x for token, found in index.items() for x in (F.lit(token), F.array(*map(entry, found)))))
    called = F.array_intersect(_tokens(), F.array(*map(F.lit, index)))
    candidates = F.flatten(F.transform(called, lambda t: F.element_at(lookup, t)))
    place = F.concat("host", F.lit("\n"), "path")
    fitting = F.filter(candidates, lambda r: F.regexp_like(place, r["pattern"]))
    best = F.array_sort(fitting, lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"]).when(a["rule"] < b["rule"], -1).when(a["rule"] > b["rule"], 1).otherwise(0))
    judged = parts.withColumn("best", F.get(best, F.lit(0)))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
