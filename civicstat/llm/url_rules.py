"""Allow and block rules for URLs, looked up by hashed expressions.

A rule names a host and the start of a path; it holds for the host and its
subdomains.  Each URL is expanded into all pairs of a host suffix and a path
prefix, as a browser's safe-browsing lookup does.  The expressions are joined
with the rules on a short prefix of their hash, then the full digests are
compared, and the longest rule that remains decides.  Suffixes and prefixes
longer than those of any rule are left out, so long URLs cost little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest by which URLs and rules are joined.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``; empty without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each followed by path prefixes of up to ``slashes`` slashes.

    A prefix ends in ``/`` or is the whole path.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(names) - (labels - 1)), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), ".")
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(slashes + 1))),
        lambda i: F.when(i < F.size(parts), F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))).otherwise(path),
    )
    return F.array_distinct(F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p)))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page: page_id, host, path, the rule that decides (or null) and the verdict.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule's path
    ends in ``/``, or else stands for exactly that path.  Of two rules of the
    same length the one with the longer host wins, then ``block``.  URLs without
    a rule, null ones included, get ``default``.  Each distinct URL is looked up
    once, however many pages have it.
    """
    expression = F.concat("host", "path")
    known = rules.select(
        expression.alias("rule"), F.length("host").alias("host_length"), "verdict",
        F.sha2(expression, 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    count = lambda name, mark: F.coalesce(F.max(F.length(name) - F.length(F.replace(name, F.lit(mark), F.lit("")))), F.lit(0))
    dots, slashes = rules.agg(count("host", "."), count("path", "/")).first()
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct()
    asked = (
        urls.select("url", F.explode(expressions(host_of(F.col("url")), path_of(F.col("url")), dots + 1, slashes)).alias("expression"))
        .select("url", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    decided = (
        asked.join(known, "prefix").where(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", F.col("verdict").alias("verdict"), "rule")).alias("best"))
        .select("url", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return pages.select("page_id", "url").join(decided, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
