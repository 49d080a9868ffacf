"""Allow and block URLs by pattern rules, trying only the rules that a URL can match.

Each rule is indexed by one literal token that a matching URL must contain: of
its tokens, the one that the fewest URLs have.  A URL's tokens fetch candidate
rules, and only those run their regular expressions.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_GAP = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for the addresses (host, then path) that match ``pattern``, a Java regular expression.

    ``literals`` are lower-case letter-digit tokens that every matching address
    holds between other characters or its ends.  ``rank`` decides between
    matching rules.  ``name`` is reported, unless null.
    """

    verdict: str
    pattern: str
    literals: tuple[str, ...]
    rank: int
    name: str | None = None


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains, and every path that starts with ``path``; longer rules win."""
    whole = re.split(TOKEN_GAP, host.lower()) + re.split(TOKEN_GAP, path.lower())[:-1]
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return Rule(verdict, pattern, tuple(t for t in whole if t), 1000 + len(host + path), host + path)


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for addresses with ``word`` in the host, between dots, hyphens or the host's ends."""
    return Rule(verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,), len(word))


# Allowed and blocked parts of the crawl.
SITES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]

# Host names with these words are blocked where no site rule decides.
UNWANTED = ["ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "track", "tracker", "xxx"]

RULES = SITES + [word_rule("block", word) for word in UNWANTED]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without ``://``."""
    begin = F.locate("://", url)
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def tokens(address: Column) -> Column:
    """The distinct tokens of an address, and the empty one, which stands for rules without literals."""
    return F.array_union(F.split(F.lower(address), TOKEN_GAP), F.array(F.lit("")))


def rarest_literals(addresses: DataFrame, rules: list[Rule]) -> list[str]:
    """For each rule its literal that the fewest addresses hold, counted over all of them."""
    literals = sorted({t for rule in rules for t in rule.literals})
    found = addresses.select(F.explode(tokens(F.col("address"))).alias("token")).where(F.col("token").isin(literals))
    counts = {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}
    return [min(rule.literals, key=lambda t: (counts.get(t, 0), t), default="") for rule in rules]


def rule_index(rules: list[Rule], keys: list[str]) -> tuple[Column, int]:
    """A constant hash table of the rules: slot ``crc32(token) % slots`` holds the rules of that token."""
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule, key in zip(rules, keys):
        entry = {"token": key, "pattern": rule.pattern, "rank": rule.rank, "name": rule.name, "verdict": rule.verdict}
        slots[crc32(key.encode()) % len(slots)].append(entry)
    kind = "array<array<struct<token string, pattern string, rank int, name string, verdict string>>>"
    return F.from_json(F.lit(json.dumps(slots)), kind), len(slots)


def judge_urls(df: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``df``: id, ``host``, ``path``, ``rule`` (name of the deciding rule) and ``verdict``.

    The matching rule of highest rank decides, the ``default`` where none
    matches.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows are judged each, and other columns are ignored.  The rules are
    a list in the job's own code; they travel with the plan, and rows are never
    shuffled.
    """
    host, path = host_and_path(F.col(url_col))
    parts = df.select(F.col(id_col), host.alias("host"), path.alias("path"))
    addresses = parts.withColumn("address", F.concat("host", "path"))
    index, slots = rule_index(rules, rarest_literals(addresses, rules))

    def fetched(token: Column) -> Column:
        slot = F.get(index, F.pmod(F.crc32(token), F.lit(slots)).cast("int"))
        return F.filter(slot, lambda rule: rule["token"] == token)

    candidates = F.flatten(F.transform(tokens(F.col("address")), fetched))
    matching = F.filter(candidates, lambda rule: F.rlike(F.col("address"), rule["pattern"]))
    best = F.array_max(F.transform(matching, lambda r: F.struct(r["rank"], r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return addresses.withColumn("best", best).select(
        id_col, "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every crawled page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
