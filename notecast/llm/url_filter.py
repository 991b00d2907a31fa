"""Allow and block rules for URLs.

A rule names a host, with all its subdomains, and the start of a path. Each URL
is expanded into the expressions that could be such a rule, the expressions
meet the rules on a short hash, full digests confirm the match, and the longest
rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A-Z only: other letters keep their case.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_HASH = 8  # hexadecimal digits: 32 bits


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def keyed(df: DataFrame) -> DataFrame:
    """Add the full digest of ``host`` and ``path`` and its short form."""
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, SHORT_HASH))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``.
    The longest fitting rule wins; among equals the longer host, then ``block``.
    URLs that no rule fits, and nulls or texts without ``://``, whose host and
    path are empty, get no rule and ``default``. Repeated rows are judged one by
    one. Only ``page_id`` and ``url`` are read.
    """
    rules = keyed(rules.select("host", "path", "verdict").where("host != ''")).select(
        "short", F.col("digest").alias("rule_digest"), "verdict", F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"))
    # Path starts are cut only at lengths that some rule has: at most one per character of the longest rule.
    lengths = [row[0] for row in rules.select(F.length("rule") - F.col("host_length")).distinct().collect()]
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"),
                                  lambda n: n <= F.length("url_path")),
                         lambda n: F.substring(F.col("url_path"), F.lit(1), n))
    # One row per URL and expression; a URL without any keeps one row, which meets no rule.
    expressions = keyed(
        pages.select("page_id", F.monotonically_increasing_id().alias("row"),
                     url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("url_path"))
        .select("*", F.explode(suffixes).alias("suffix"))
        .select("page_id", "row", F.col("host").alias("url_host"), F.col("suffix").alias("host"), "url_path",
                F.explode_outer(starts).alias("path"))).drop("host", "path")
    # Rules that share only the short hash are candidates until their digest is compared.
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.struct(
        F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")))
    return (expressions.join(rules, "short", "left")
            .groupBy("row", "page_id", F.col("url_host").alias("host"), F.col("url_path").alias("path"))
            .agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
