"""URL filters: explicit host rules first, then a weighted vocabulary of URL terms.

The vocabulary is searched with one Aho-Corasick automaton. A term counts only
where it stands by itself, between characters other than letters and digits.
One strict term rejects a URL; soft terms reject it when enough different ones
occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host, path and verdict of each explicit rule.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Terms that reject a URL alone, and terms of which several must occur.
STRICT_TERMS = ["porn", "xxx", "viagra", "casino", "spam-farm", "escort", "warez"]
SOFT_TERMS = ["free", "win", "bonus", "bet", "cheap", "pills", "adult", "sex", "poker", "loan",
              "jackpot", "spam", "hot", "prize"]
SOFT_LIMIT = 2

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without a scheme or for NULL."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, NULL when none does."""
    out = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out


def automaton(strict: list[str], soft: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def term_hits(url: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Different strict and soft terms that stand by themselves in a URL."""
    url, hits = url.lower(), set()
    for end, (term, is_strict) in terms.iter(url):
        start = end - len(term) + 1
        if not (start and url[start - 1].isalnum() or url[end + 1:end + 2].isalnum()):
            hits.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in hits)
    return strict, len(hits) - strict


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str, str]] = RULES, strict: list[str] = STRICT_TERMS,
               soft: list[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """(id, host, path, rule, verdict, strict_hits, soft_hits), one row per row of `pages`.

    The longest explicit rule that fits decides; otherwise the terms do. A
    NULL URL, or one without a scheme, has an empty host and path and is
    judged by its terms alone (NULL: none, so it is allowed). Repeated rows
    stay; other columns are not read.
    """
    def hits(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = automaton(strict, soft)
        for column in columns:
            found = [term_hits(u or "", terms) for u in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([f[i] for f in found], pa.int32()) for i in range(2)],
                ["strict_hits", "soft_hits"])

    udf = F.arrow_udf(hits, "strict_hits int, soft_hits int")
    host, path = host_and_path(F.col("_url"))
    parts = (pages.select(F.col(id_col), F.col(url_col).alias("_url"))
                  .select(id_col, host.alias("host"), path.alias("path"), udf("_url").alias("_h")))
    rejected = (F.col("_h.strict_hits") > 0) | (F.col("_h.soft_hits") >= soft_limit)
    return (parts.withColumn("_r", matching_rule(F.col("host"), F.col("path"), rules))
                 .select(id_col, "host", "path", F.col("_r.rule").alias("rule"),
                         F.coalesce("_r.verdict", F.when(rejected, "block").otherwise("allow"))
                          .alias("verdict"), "_h.strict_hits", "_h.soft_hits"))
