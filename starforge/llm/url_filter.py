"""Allow and block rules for page addresses, matched by hashed host-suffix and path-prefix expressions.

A rule is a host, a path and a verdict.  It fits an address whose host is the
rule's or a subdomain of it and whose path starts with the rule's.  Of several
rules that fit, the longest (host and path together) wins; on equal length the
longer host, then a block before an allow.

Every address is expanded into its host-suffix and path-prefix expressions, as
many as the rules have different numbers of host labels and path lengths.  The
expressions are joined to the rules on a short prefix of their SHA-256 digest,
and a match counts only if the full digests agree.  Everything runs as
built-in expressions.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased; the path follows it up to ``?``, ``#`` or the end.  An
address that is NULL or lacks ``://`` has an empty host and path, fits no rule
and gets the default verdict, and so does every address if there are no rules.
Every input row gives one output row, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host, path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
PREFIX_HEX = 8


def url_host(url: Column | str) -> Column:
    """Host of an address, with A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path of an address, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keys: list[str] | None = None,
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: its ``keys``, host, path, the winning rule as text (or NULL) and the verdict.

    ``rules`` has the columns host, path and verdict.  The numbers of host
    labels and the path lengths that rules use are read first; there are at
    most as many of them as the longest rule has characters.
    """
    keys = keys if keys is not None else [c for c in pages.columns if c not in (url, "host", "path", "rule", "verdict")]
    sought = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict")).dropna().distinct()
    shapes = sought.agg(F.collect_set(_labels(F.col("rule_host"))), F.collect_set(F.length("rule_path"))).first()
    depths, lengths = sorted(shapes[0]) or [0], sorted(shapes[1]) or [0]
    sought = sought.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path"))) \
        .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_HEX))

    split = pages.select(*keys, url_host(url).alias("host"), url_path(url).alias("path"))
    places = split.select("host", "path").distinct() \
        .select("*", F.explode(F.array(*map(F.lit, depths))).alias("depth")) \
        .where(_labels(F.col("host")) >= F.col("depth")) \
        .select("host", "path", F.expr("substring_index(host, '.', -depth)").alias("suffix"),
                F.explode(F.array(*map(F.lit, lengths))).alias("length")) \
        .where(F.length("path") >= F.col("length")) \
        .withColumn("digest", _digest(F.col("suffix"), F.expr("substring(path, 1, length)")))
    fits = places.join(sought, F.substring("digest", 1, PREFIX_HEX) == F.col("rule_prefix")) \
        .where(F.col("digest") == F.col("rule_digest"))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"),
                    (F.col("rule_verdict") == "block").cast("int"))
    best = fits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")) \
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"), rank).alias("_best"))
    return split.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        *keys, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(pages: DataFrame) -> DataFrame:
    """The verdict of the standard rules on every page."""
    rules = pages.sparkSession.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, keys=["page_id"])
