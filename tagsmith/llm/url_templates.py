"""URL filters: fixed host and path rules, and a tree of path templates learned from labels.

The paths of each host grow a tree of templates, one segment at a time. Segments that vary
from page to page become wildcards, and so do those whose share of unwanted pages does not
differ from that of the branch above; together they make one branch. Every branch has a
smoothed share of good pages among its labelled ones, and URLs under a branch whose share is
low are blocked. A branch is followed as long as it holds both wanted and unwanted pages and
more than one path. Everything is built from column expressions, and only host, path segments
and counts are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.session import stored


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TreeSettings:
    """When names become wildcards and branches are blocked.

    ``prior`` is the number of observations that the branch above counts for, ``deviation``
    the distance in standard errors that sets a branch apart, and ``least_purity`` the share of
    good pages below which URLs are blocked. Where a branch has more than ``many_names``
    names, those with fewer than ``few_pages`` pages vary from page to page.
    """

    prior: float = 10.0
    deviation: float = 3.0
    least_purity: float = 0.5
    many_names: int = 20
    few_pages: int = 5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def segments_of(path: Column) -> Column:
    """The path's segments; numbers, also inside names, and long hexadecimal ids are ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.regexp_replace(s, r"(?i)[0-9a-f]{8}[0-9a-f-]*|[0-9]+", "*"))


def template_tree(pages: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The template and verdict of every path of each host.

    ``pages`` has ``host``, ``segments`` and ``unwanted`` (boolean, null if not labelled).
    Returns host, segments, ``template`` (the branch that the path belongs to), ``purity`` and
    ``blocked``. Hosts without labels follow the share among all pages.
    """
    counts = {"n": F.count("unwanted"), "bad": F.count_if("unwanted"), "pages": F.count(F.lit(1))}
    paths = stored(pages.groupBy("host", "segments").agg(*[c.alias(name) for name, c in counts.items()]), "url-paths")
    overall = paths.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("share")).first()["share"]
    sums = [F.sum(name).alias(f"all_{name}") for name in counts]

    branch, level, closed = ["host", "template"], 0, []
    followed = paths.withColumns({"template": F.lit(""), "above": F.lit(overall).cast("double")})
    while True:
        total = followed.groupBy(*branch).agg(*sums, F.count(F.lit(1)).alias("paths"))
        share = (F.col("all_bad") + settings.prior * F.col("above")) / (F.col("all_n") + settings.prior)
        judged = followed.join(total, branch).withColumn("share", share)
        mixed = (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_n")) & (F.col("paths") > 1)
        judged = stored(judged.withColumn("goes_on", mixed & (F.size("segments") > level)), "url-branches")
        closed.append(judged.where("NOT goes_on").select("host", "segments", "template", "share"))
        below = judged.where("goes_on").select("host", "segments", *counts, "template", F.col("share").alias("above"))
        if below.isEmpty():
            break
        below = below.withColumn("name", F.get("segments", F.lit(level)))
        names = below.groupBy(*branch, "name").agg(*sums, F.max("above").alias("above"))
        many = names.groupBy(*branch).agg((F.count(F.lit(1)) > settings.many_names).alias("many"))
        error = F.sqrt(F.col("above") * (1 - F.col("above")) / F.col("all_n"))
        apart = F.abs(F.col("all_bad") / F.col("all_n") - F.col("above")) > settings.deviation * error
        varies = F.col("many") & (F.col("all_pages") < settings.few_pages)
        own = names.where("all_n > 0").join(many, branch).where(apart & ~varies).select(*branch, "name", F.col("name").alias("own_name"))
        below = below.join(own, [*branch, "name"], "left")
        followed = below.withColumn("template", F.concat("template", F.lit("/"), F.coalesce("own_name", F.lit("*"))))
        followed = followed.drop("name", "own_name")
        level += 1
    return reduce(DataFrame.unionByName, closed).select(
        "host",
        "segments",
        F.when(F.col("template") == "", "/").otherwise(F.col("template")).alias("template"),
        (1 - F.col("share")).alias("purity"),
        (1 - F.col("share") < settings.least_purity).alias("blocked"),
    )


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: Sequence[UrlRule], settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for the URL of every row of ``pages`` (page_id, url).

    The longest fitting rule decides; URLs without one are judged by their template.
    ``labels`` has page_id and the boolean ``unwanted``. Returns page_id, host, path,
    ``rule`` (null if none fits), ``verdict``, ``template`` and ``purity``. A null URL and one
    without ``://`` have an empty host and path and are judged together.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("segments", segments_of(F.col("path")))
    known = labels.groupBy("page_id").agg(F.max("unwanted").alias("unwanted"))
    tree = template_tree(parts.join(known, "page_id", "left"), settings)
    by_rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (
        parts.join(tree, ["host", "segments"], "left")
        .withColumn("by_rule", by_rule)
        .select(
            "page_id",
            "host",
            "path",
            F.col("by_rule.rule").alias("rule"),
            F.coalesce(F.col("by_rule.verdict"), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
            "template",
            "purity",
        )
    )
