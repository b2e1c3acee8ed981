"""Allow and block rules for URLs, matched by hash the way browsers check lists of unsafe sites.

Each URL is expanded into expressions: every ending of its host that starts at a label,
joined with every beginning of its path that is as long as some rule's path. Expressions
meet rules in an equi-join on a short prefix of their digests alone; the full digests of the
few rules listed under that prefix then confirm the match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import packed, unpacked

# (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8  # hexadecimal digits of a digest that the join compares

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule_host string, rule_path string, rule_verdict string")


def _hashed(expression: Column) -> list[Column]:
    digest = F.sha2(expression.cast("binary"), 256)
    return [F.substring(digest, 1, PREFIX_DIGITS).alias("short"), digest.alias("digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (columns of those names are replaced).

    ``rules`` has rule_host, rule_path and rule_verdict. A rule fits its host and all its
    subdomains where the path starts with the rule's path. The longest fitting rule
    decides; of rules with the same text, block goes before allow. Without a rule, ``rule``
    is null and ``verdict`` the default. A null URL, or one without ``://``, has an empty
    host and path. Every row is kept, repeated rows too.

    The rules' distinct path lengths are read by the driver: at most as many numbers as the
    longest rule has characters. Each distinct URL is judged once.
    """
    rule = F.concat("rule_host", "rule_path")
    rules = rules.where("rule_host is not null and rule_path is not null and rule_verdict is not null").select(
        rule.alias("rule"), "rule_verdict", F.length("rule_path").alias("path_length"), *_hashed(rule)
    )
    listed = rules.distinct().groupBy("short").agg(F.collect_list(F.struct("digest", "rule", "rule_verdict")).alias("listed"))
    lengths = [row[0] for row in rules.select("path_length").distinct().collect()]
    judged = packed(pages, host=url_host(F.col("url")), path=url_path(F.col("url")))

    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(endings).alias("ending"))
        .select("host", "path", "ending", F.explode(beginnings).alias("length"))
        .select("host", "path", *_hashed(F.concat("ending", F.substring("path", F.lit(1), F.col("length")))))
    )
    confirmed = F.filter("listed", lambda listed: listed["digest"] == F.col("digest"))
    order = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule")
    best = (
        expressions.join(listed, "short")
        .select("host", "path", F.inline(confirmed))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "rule_verdict"), order).alias("best"))
    )
    return unpacked(
        judged.join(best, ["host", "path"], "left"), pages.columns, host=F.col("host"), path=F.col("path"),
        rule=F.col("best.rule"), verdict=F.coalesce("best.rule_verdict", F.lit(default)),
    )


def run_url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page by the rules above."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
