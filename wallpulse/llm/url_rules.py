"""Allow and block rules for URLs, by host suffix and path prefix.

A rule fits its host with all subdomains, and the paths that start with its own. Every
URL is expanded into the expressions a rule could have for it: its host's suffixes, each
with the path prefixes whose lengths occur among the rules. Expressions meet rules
on a short prefix of their digests, which keeps the join keys small; the full digest then
confirms the match, and the longest rule wins.

URLs that no rule can tell apart (same host, same path up to the longest rule path)
are judged once, so a host with a third of all pages is a few rows here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``; ASCII letters in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Per row of ``pages``: id, url, host, path, rule (host and path; NULL if none fits) and verdict.

    ``rules`` has host, path and action (allow or block). If a rule is listed with both
    actions, block wins. Where no rule fits, the verdict is ``default``. A NULL url or one
    without ``://`` has an empty host and path. Repeated rows and NULL ids keep their rows.
    Only the distinct path lengths and the largest number of host labels of the
    rules reach the driver.
    """
    rules = rules.select("host", "path", "action").where("host IS NOT NULL AND path IS NOT NULL")
    shape = rules.agg(F.collect_set(F.length("path")), F.max(F.size(F.split("host", r"\.")))).first()
    lengths, labels = sorted(shape[0]), shape[1] or 0
    rows = pages.select(
        F.col(id_col), F.col(url_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    ).withColumn("head", F.substring("path", 1, max(lengths, default=0)))
    sites = rows.select("host", "head").distinct()
    suffix = F.explode(F.expr(f"transform(sequence(1, least({max(labels, 1)}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))"))
    tails = F.array_compact(
        F.array(*[F.when(F.length("head") >= n, F.concat("suffix", F.substring("head", 1, n))) for n in lengths] or [F.lit(None).cast("string")])
    )
    tried = (
        sites.select("host", "head", suffix.alias("suffix"))
        .select("host", "head", F.explode(tails).alias("expression"))
        .withColumn("digest", _digest(F.col("expression")))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    listed = rules.select(F.concat("host", "path").alias("rule"), "action").select(
        "rule", "action", _digest(F.col("rule")).alias("full"), F.substring(_digest(F.col("rule")), 1, 8).alias("short")
    )
    verdicts = (
        tried.join(listed, "short")
        .where("digest = full")
        .groupBy("host", "head")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "action", "rule")).alias("best"))
    )
    return rows.join(verdicts, ["host", "head"], "left").select(
        id_col, url_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict")
    )
