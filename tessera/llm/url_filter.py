"""URL filtering by host and path rules and by a list of unwanted pages.

A page's address is reduced to a canonical form and looked up in a blocked
Bloom filter of the listed ones, which stays small however long the list is.
Most pages end there. The possible hits alone are
joined with the list itself, which removes the false ones. All steps are
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bloom import with_maybe

_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.`` or ``m.``, query, fragment, ``.html`` and closing slashes."""
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.regexp_replace(url_path(url), r"(\.html?)?/*$", ""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null.

    A rule such as ``("block", "example.com/de/")`` fits its host and all
    subdomains of it where the path starts with the rule's.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (allow or block) to pages with a url.

    The longest fitting rule decides; without one, a page is blocked if its
    canonical url is in ``listed``, a table with a column ``url``. Null and
    malformed urls have an empty host and path and are never listed.
    """
    pages = pages.drop("host", "path", "rule", "listed", "verdict")
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical != ''").distinct()
    rule = matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")
    read = (pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
            .withColumns({"_rule": rule, "canonical": canonical_url(F.col("url"))}))
    probed = with_maybe(read, "canonical", listed).withColumn("_maybe", F.col("_maybe") & F.col("_rule").isNull())
    sure = probed.where("not _maybe").withColumn("listed", F.lit(False))
    maybe = probed.where("_maybe").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    both = sure.unionByName(maybe.withColumn("listed", F.coalesce("listed", F.lit(False))))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return both.select(*pages.columns, "host", "path", F.col("_rule.rule").alias("rule"), "listed", verdict.alias("verdict"))
