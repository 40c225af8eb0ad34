"""URL filter: host and path rules first, then a weighted vocabulary of URL terms.

A rule such as ``example.com/en/`` holds for its host and all subdomains where the path begins with the rule's; the longest one that
holds decides. A URL without a rule is searched by an Aho-Corasick automaton for strict and soft terms. Only terms between boundaries
count: no letter may stand beside them, so ``essex`` holds no ``sex``. One strict term, or ``SOFT_LIMIT`` distinct soft ones, block the URL.

A null URL, or one without ``://``, has an empty host and path; it has no rule, and only the text it has is searched. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.sources.tables import load

#: Rule to verdict.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Terms that block a URL alone.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "onlinecasino", "sportsbook", "warez", "keygen")
#: Terms that block a URL together with others.
SOFT_TERMS = ("sex", "adult", "nude", "naked", "erotic", "webcam", "dating", "casino", "poker", "betting", "slots", "jackpot", "viagra", "cialis", "crack", "torrent")
SOFT_LIMIT = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path without query and fragment."""
    begin = F.locate("://", url)
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that holds for a host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def term_counts(url: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> Column:
    """A struct of how many distinct ``strict`` and ``soft`` terms the URL holds between boundaries."""

    @F.arrow_udf("struct<strict: int, soft: int>")
    def count(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for kind, terms in enumerate((strict, soft)):
            for term in terms:
                automaton.add_word(term, (kind, term))
        automaton.make_automaton()
        counts = []
        for url in urls.to_pylist():
            text = (url or "").lower()
            found = {
                (kind, term)
                for end, (kind, term) in automaton.iter(text)
                if not text[end + 1 : end + 2].isalpha() and not text[max(0, end - len(term)) : end - len(term) + 1].isalpha()
            }
            soft_found = sum(kind for kind, _ in found)
            counts.append((len(found) - soft_found, soft_found))
        return pa.StructArray.from_arrays([pa.array([c[k] for c in counts], pa.int32()) for k in (0, 1)], ["strict", "soft"])

    return count(url)


def judged_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and the numbers of strict and soft terms for every row of ``pages``."""
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), term_counts(pages["url"]).alias("terms"))
    by_terms = F.when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= SOFT_LIMIT), "block").otherwise("allow")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"), "terms.strict", "terms.soft"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judged_urls(load(spark, data_dir, "pages"))
