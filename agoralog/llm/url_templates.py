"""Verdicts on web addresses from rules and from a tree of path templates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.session import staged


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), letters, letters.lower()), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The fitting rule with the longest text as ``(rule, verdict)``, or null; on equal length the longer host wins."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    return F.coalesce(
        *[
            F.when(
                ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in ranked
        ],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def path_templates(urls: DataFrame, least: int = 5, alike_z: float = 1.96) -> DataFrame:
    """``(host, path, template, n, labelled, blocked)`` for distinct ``(host, path, n, labelled, blocked)`` rows.

    The tree grows from each host's root, one path segment a level. A segment
    stays as it is if it is common below its parent (at least ``least`` visits,
    and no fewer than its siblings have on average) and its share of blocked
    addresses differs from its siblings' by more than ``alike_z`` standard
    errors, or if only one of the two has labels at all. All other branches,
    variable or statistically alike, merge into one wildcard.

    Levels are added until no template has more than ``least`` visits below it,
    for then none can split. Segments below that share their ancestor's template.
    """
    urls = urls.withColumn("template", F.lit("")).withColumn("segments", F.split(F.substring("path", 2, 1 << 30), "/"))
    level = 0
    while _can_split(urls, level, least):
        urls = staged(_next_level(urls, level, least, alike_z), "templates")
        level += 1
    return urls.drop("segments")


def _can_split(urls: DataFrame, level: int, least: int) -> bool:
    below = urls.filter(F.get("segments", F.lit(level)).isNotNull()).groupBy("host", "template").agg(F.sum("n").alias("n"))
    return not below.filter(F.col("n") > least).isEmpty()


def _next_level(urls: DataFrame, level: int, least: int, alike_z: float) -> DataFrame:
    """Every template grown by one segment or wildcard, where the path has one more."""
    urls = urls.withColumn("segment", F.get("segments", F.lit(level)))
    branch = ["host", "template", "segment"]
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    branches = urls.filter(F.col("segment").isNotNull()).groupBy(*branch).agg(*sums)
    parents = branches.groupBy("host", "template").agg(
        F.avg("n").alias("usual_n"), *[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "blocked")]
    )
    others = F.col("all_labelled") - F.col("labelled")
    share = F.try_divide("all_blocked", "all_labelled")
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), others)))
    gap = F.abs(F.try_divide("blocked", "labelled") - F.try_divide(F.col("all_blocked") - F.col("blocked"), others))
    kept = branches.join(parents, ["host", "template"]).filter(
        (F.col("n") >= F.greatest(F.lit(least), "usual_n"))
        & (F.coalesce(gap > alike_z * error, F.lit(False)) | ((F.col("labelled") > 0) != (others > 0)))
        & (F.col("n") < F.col("all_n"))
    )
    grown = F.concat("template", F.lit("/"), F.when(F.col("kept"), F.col("segment")).otherwise("*"))
    return urls.join(kept.select(*branch, F.lit(True).alias("kept")), branch, "left").select(
        "host",
        "path",
        "segments",
        "n",
        "labelled",
        "blocked",
        F.when(F.col("segment").isNull(), F.col("template")).otherwise(grown).alias("template"),
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    id_col: str = "page_id",
    url_col: str = "url",
    reject_at: float = 0.8,
    weight: float = 10.0,
) -> DataFrame:
    """``(id, host, path, rule, verdict, template, purity)`` of every row.

    Where a rule fits, the longest one decides. These addresses are the labels
    for the rest: a path template is rejected if the share of blocked among
    its labelled addresses reaches ``reject_at``. The share is smoothed with
    ``weight`` addresses at the host's own smoothed share, and that with the
    share of all labelled addresses. A template without labels is never rejected.
    Null addresses and those without ``://`` have an empty host and path.
    Repeated rows and null ids stay as they are; other columns are ignored.
    """
    host, path = split_url(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    urls = parsed.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("fit").alias("labelled"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked"),
    )
    urls = path_templates(staged(urls, "urls"))
    total = urls.agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).first()
    overall = total.blocked / total.labelled if total.labelled else 0.0
    hosts = urls.groupBy("host").agg(
        ((F.sum("blocked") + weight * overall) / (F.sum("labelled") + weight)).alias("host_share")
    )
    purity = urls.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    purity = purity.join(hosts, "host").select(
        "host",
        "template",
        (F.col("labelled") > 0).alias("known"),
        ((F.col("blocked") + weight * F.col("host_share")) / (F.col("labelled") + weight)).alias("purity"),
    )
    judged = urls.select("host", "path", "template").join(purity, ["host", "template"])
    return parsed.join(judged, ["host", "path"], "left").select(
        "id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("known") & (F.col("purity") >= reject_at), "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )
