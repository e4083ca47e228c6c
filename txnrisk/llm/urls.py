"""URL filters: allow and block rules by host and path, the longest fitting rule wins.

Every distinct URL is expanded into the pairs of host suffix and path prefix
that a rule could have, and these are joined with the rules on a 32-bit prefix
of their SHA-256. Equal full digests confirm a match. Only suffixes and
prefixes of lengths that occur among the rules are made, so that long URLs
stay cheap. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, saved

#: (verdict, host, path prefix)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
NO_RULE = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every distinct non-null ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all
    subdomains if the path starts with the rule's. The longest host wins, then
    the longest path; of equal rules with both verdicts, block wins. URLs that no
    rule fits get a null rule and are allowed, as are all without rules. Very
    long URLs are read whole.
    """
    rules = rules.where("host is not null and path is not null").select(
        "verdict", F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
    rules = saved(rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))), "rules")
    lengths = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("hosts"),
                        F.collect_set(F.length("rule_path")).alias("paths"))
    parts = urls.select("url").where("url is not null").distinct().select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    labels = F.split("host", r"\.")
    expanded = (parts.crossJoin(F.broadcast(lengths))  # one row
                .select("url", "path", labels.alias("labels"), "paths", F.explode("hosts").alias("n"))
                .where(F.size("labels") >= F.col("n"))
                .select("url", "path", F.array_join(F.slice("labels", -F.col("n"), F.col("n")), ".").alias("suffix"), F.explode("paths").alias("m"))
                .where(F.length("path") >= F.col("m"))
                .select("url", _digest(F.col("suffix"), F.substring("path", F.lit(1), F.col("m"))).alias("full")))
    best = F.max(F.struct(F.length("rule_host"), F.length("rule_path"), "verdict", "rule_host", "rule_path")).alias("best")
    matched = (expanded.withColumn("short", F.substring("full", 1, 8))
               .join(rules.withColumn("short", F.substring("digest", 1, 8)), "short").where("full = digest")
               .groupBy("url").agg(best))
    return (parts.join(matched, "url", "left")
            .select("url", "host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"),
                    F.coalesce("best.verdict", F.lit(NO_RULE)).alias("verdict")))


def filtered_pages(spark: SparkSession, source_dir: str, rules: tuple = RULES) -> DataFrame:
    """The verdict on every page's URL. A null URL has an empty host and path and no rule."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    found = judge_urls(pages, spark.createDataFrame(list(rules), "verdict string, host string, path string"))
    return pages.join(found, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(NO_RULE)).alias("verdict"))
