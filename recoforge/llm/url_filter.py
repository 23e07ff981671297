"""Judge URLs by rules, and by the record of their path templates.

Rules name a host and the beginning of a path. URLs that no rule fits are
judged by what the rules say of similar URLs: each host has a tree of path
templates, in which numbers and segments that vary are wildcards. Where only some URLs
are blocked, the segments above these stay apart, so that no other segment
inherits their record. A branch whose share of
blocked URLs does not differ from that of its siblings is merged with them. A
template is rejected if the share of blocked URLs among its labelled ones is
above a limit. Shares are smoothed as if a few more URLs had been allowed, so a
template without evidence is never rejected.

Null URLs and those without ``://`` have an empty host and path and are allowed.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoforge.operators.ranking import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A segment is variable if its place in the tree has more different values than this.
MOST_BRANCHES = 50
#: Levels of the tree; what follows is one wildcard.
DEPTH = 6
#: Allowed URLs that each template is credited with.
SMOOTHING = 5.0
#: Chance at which two branches with the same share are told apart.
MERGE_ERROR = 0.05
LIMIT = 0.7


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the (verdict, host/path) rules that fits the columns ``host`` and ``path``, as a struct.

    A rule fits its host and all subdomains. Of equally long rules the first counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def templates(urls: DataFrame) -> DataFrame:
    """The path template of each ``shape`` of each ``host``, with wildcards for segments that vary.

    Rows stand for ``count`` URLs each, with ``blocked`` as their label (null:
    none). The tree is walked from the root: at each level, the places that
    have too many different segments get a wildcard, and what lay below them is
    joined. Segments with blocked URLs only join if all URLs of the place are blocked.
    """
    shapes = urls.groupBy("host", "shape").agg(F.sum("count").alias("_urls"), F.sum(F.when(F.col("blocked"), F.col("count")).otherwise(0)).alias("_bad"))
    shapes = shapes.withColumns({"_left": F.split("shape", "/"), "template": F.lit("")})
    for level in range(DEPTH):
        shapes = shapes.withColumn("_here", F.coalesce(F.get("_left", F.lit(level)), F.lit("")))
        segments = shapes.groupBy("host", "template", "_here").agg(F.sum("_urls").alias("_urls"), F.sum("_bad").alias("_bad"))
        wide = (segments.groupBy("host", "template").agg(F.count(F.lit(1)).alias("_n"), (F.sum("_bad") == F.sum("_urls")).alias("_all"))
                .where(F.col("_n") > MOST_BRANCHES).select("host", "template", "_all"))
        joined = (segments.join(wide, ["host", "template"]).where("_all or _bad = 0")
                  .select("host", "template", "_here", F.lit("*").alias("_any")))
        step = F.when(F.size("_left") > level, F.concat(F.lit("/" if level else ""), F.coalesce("_any", "_here"))).otherwise("")
        shapes = materialize(shapes.join(joined, ["host", "template", "_here"], "left")
                             .select("host", "shape", "_urls", "_bad", "_left", F.concat("template", step).alias("template")))
    deeper = F.when(F.size("_left") > DEPTH, F.lit("/**")).otherwise("")
    return shapes.select("host", "shape", F.concat("template", deeper).alias("template"))


def template_purity(labelled: DataFrame) -> DataFrame:
    """The smoothed share of blocked URLs of each (host, template).

    Rows stand for ``count`` URLs each, with ``blocked`` as their label (null: none).
    """
    number = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    counts = labelled.groupBy("host", "template").agg(number(F.col("blocked").isNotNull()).alias("n"), number(F.col("blocked")).alias("bad"))
    siblings = Window.partitionBy("host", F.regexp_replace("template", "[^/]*/?$", ""))
    counts = counts.withColumns({"_n": F.sum("n").over(siblings) - F.col("n"), "_bad": F.sum("bad").over(siblings) - F.col("bad")})
    gap = F.abs(F.col("bad") / F.nullif("n", F.lit(0)) - F.col("_bad") / F.nullif("_n", F.lit(0)))
    bound = (log(2 / MERGE_ERROR) / 2) ** 0.5 * (1 / F.sqrt(F.nullif("n", F.lit(0))) + 1 / F.sqrt(F.nullif("_n", F.lit(0))))
    alike = F.coalesce(gap < bound, F.lit(False)).cast("int")
    purity = (F.col("bad") + alike * F.col("_bad")) / (F.col("n") + alike * F.col("_n") + SMOOTHING)
    return counts.select("host", "template", purity.alias("purity"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", limit: float = LIMIT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block) to every page."""
    names = ("host", "path", "rule", "template", "purity", "verdict")
    kept = [c for c in pages.columns if c not in names]
    parsed = pages.select(*[F.col(c).alias(f"_own_{i}") for i, c in enumerate(kept)],
                          host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    parsed = (parsed.withColumn("_rule", matching_rule(rules))
              .withColumn("shape", F.regexp_replace("path", "[0-9]+", "*")))
    counted = materialize(parsed.groupBy("host", "shape", (F.col("_rule.verdict") == "block").alias("blocked")).count())
    tree = materialize(templates(counted))
    rows = counted.join(tree, ["host", "shape"])
    record = tree.join(template_purity(rows), ["host", "template"])
    own = F.when(F.col("purity") > limit, "block").otherwise("allow")
    return parsed.join(record, ["host", "shape"]).select(
        *[F.col(f"_own_{i}").alias(c) for i, c in enumerate(kept)], "host", "path", F.col("_rule.rule").alias("rule"), "template", "purity",
        F.coalesce("_rule.verdict", own).alias("verdict"))
