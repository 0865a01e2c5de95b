"""Verdicts on URLs by many rules, of which each URL tries only a few.

Every rule names words that a URL must hold to fit it.  The rule is filed under
the one of these words that the fewest URLs hold.  A URL's own words then fetch
the candidate rules, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.sources.tables import read_table

_WORD = r"[A-Za-z0-9]+"


class Rule(NamedTuple):
    """``pattern`` is matched from the start of host and path; ``words`` occur in every URL that fits."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    listed: bool


def site_rule(name: str, verdict: str) -> Rule:
    """A rule like ``example.com/blog/``: a host with all its subdomains, and the start of the path."""
    host, slash, path = name.partition("/")
    # A word at the very end may go on in the URL, so it cannot be looked up.
    words = re.findall(_WORD, host) + re.findall(_WORD + r"(?=[^A-Za-z0-9])", slash + path)
    return Rule(name, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words), True)


def phrase_rule(phrase: str, verdict: str = "block") -> Rule:
    """A rule that fits wherever these whole words stand together in host or path, in any letter case."""
    words = tuple(re.findall(_WORD, phrase))
    return Rule(phrase, verdict, rf"(?s:.*)(?<![A-Za-z0-9])(?ai:{'[-_.+]+'.join(words)})(?![A-Za-z0-9])", words, False)


SITE_RULES = (
    site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"),
)
#: Words that mark gambling, pills, adult content, loans or advertising wherever they stand.
SPAM_WORDS = tuple("""
    casino casinos bets betting gambling jackpot jackpots poker roulette blackjack baccarat sportsbook sportsbooks bookmaker
    bookmakers pill pills viagra cialis levitra tramadol xanax phentermine valium ambien adult porn porno pornos xxx nudes
    escort escorts hentai milf camgirl camgirls webcams payday ads adserver adservers advert adverts adclick popunder
    popunders clickbait warez keygen keygens
""".split())
#: Words that do so only together.
SPAM_PHRASES = (
    "spam-farm", "link-farm", "free-money", "easy-money", "fast-cash", "quick-cash", "free-spins", "slot-machines", "online-slots",
    "quick-loans", "instant-loans", "replica-watches", "replica-bags", "fake-watches", "live-cams", "sex-cams", "free-sex",
    "hot-singles", "miracle-diet", "miracle-cure", "diet-pills", "crypto-doubler", "bitcoin-doubler", "essay-mill",
    "buy-essays", "buy-followers", "buy-backlinks", "cheap-meds", "online-pharmacy",
)
RULES = (*SITE_RULES, *map(phrase_rule, SPAM_WORDS + SPAM_PHRASES))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lowered, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, phrase, verdict`` to every row.

    Of the fitting site rules the longest decides; of equally long ones, the
    first in code-point order.  Without any, a URL is blocked if a phrase rule
    blocks it, else allowed.  Null and malformed URLs have empty parts and are
    allowed.  Columns of these names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.withColumns({"host": host, "path": path})
    wanted = sorted({w.lower() for r in rules for w in r.words})
    held = parted.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.concat("host", "path")), F.lit(f"({_WORD})")))).alias("word")).filter(F.col("word").isin(wanted))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # words of rules only
    filed = defaultdict(list)
    for rule in rules:
        filed[min(map(str.lower, rule.words), key=lambda w: (counts.get(w, 0), w))].append(rule[:])
    filed = dict(filed)

    @F.pandas_udf("rule string, phrase string, verdict string")
    def judged(whole):
        import pandas as pd

        index = {w: [(re.compile(r[2]), r) for r in found] for w, found in filed.items()}
        rows = []
        for url in whole:
            fits = [r for w in {w.lower() for w in re.findall(_WORD, url)} & index.keys() for p, r in index[w] if p.match(url)]
            sites = sorted((-len(r[0]), r[0], r[1]) for r in fits if r[4])
            phrases = sorted((r[1] != "block", r[0], r[1]) for r in fits if not r[4])
            verdict = sites[0][2] if sites else phrases[0][2] if phrases else "allow"
            rows.append((sites[0][1] if sites else None, phrases[0][1] if phrases else None, verdict))
        return pd.DataFrame(rows, columns=["rule", "phrase", "verdict"])

    out = parted.withColumn("_judged", judged(F.concat("host", "path")))
    return out.withColumns({c: F.col(f"_judged.{c}") for c in ("rule", "phrase", "verdict")}).drop("_judged")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every one of the ``pages``."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "phrase")
