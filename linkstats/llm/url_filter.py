"""Judging URLs by rules and, beyond them, by path templates learned per host.

Paths are generalised into templates, segment by segment: numbers become
``#``, and a segment that is rare among the URLs with the same beginning becomes
``*``. Templates of one host whose labelled URLs are blocked about equally often
are merged. A template is rejected if its smoothed share of blocked URLs among
the labelled ones is high. Where no other labels are given, the URLs that a
rule covers are the labelled ones. A template without labelled URLs goes by those
that read the same on other hosts, and is allowed if none of them has any:
how often other places are blocked says nothing about it.

Everything is a DataFrame expression, aggregate or equi-join. Counts are taken
over path shapes, of which a busy host has few, and not over its URLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import checkpointed, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host, which stands for its subdomains too, and the beginning of a path."""

    verdict: str
    place: str


RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/es/"), Rule("block", "net/fr/"))


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path, as written; both empty if the URL is null or has no ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, rest, 1), UPPER, LOWER), F.regexp_extract(text, rest, 2)


def longest_rule(rules: tuple[Rule, ...]) -> Column:
    """A struct of the longest rule that fits ``host`` and ``path``, its ``place`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<place:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        host, slash, path = rule.place.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(shapes: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Add a ``template`` to rows of ``host``, ``shape`` (a path with ``#`` for numbers) and their URL count ``n``.

    Within the URLs of a host that begin alike, a segment that less than
    ``least_share`` of them carry is variable. An empty segment marks a path's
    end. A branch with a single shape ends at once, however deep that is. Each level
    is stored, since the next one reads it several times.
    """
    marked = shapes.withColumns({"segments": F.filter(F.split("shape", "/"), lambda x: x != ""), "template": F.lit("")})
    ended, level = [], 0
    while not level or not marked.isEmpty():
        marked = marked.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        each = marked.groupBy("host", "template", "segment").agg(F.sum("n").alias("own"))
        whole = marked.groupBy("host", "template").agg(F.sum("n").alias("all"), (F.min("shape") == F.max("shape")).alias("single"))
        kept = (F.col("own") >= least_share * F.col("all")) | (F.col("segment") == "")
        named = each.join(whole, ["host", "template"]).select("host", "template", "segment", "single", F.when(kept, F.col("segment")).otherwise("*").alias("name"))
        rest = F.array_join(F.concat(F.slice("segments", level + 1, F.greatest(F.size("segments") - level, F.lit(0))), F.array(F.lit(""))), "/")
        longer = F.concat("template", F.lit("/"), F.when(F.col("single"), rest).otherwise(F.col("name")))
        marked = marked.join(named, ["host", "template", "segment"]).withColumns({"template": longer, "done": F.col("single") | (F.size("segments") == level)})
        marked = checkpointed(marked.drop("name", "segment", "single"))
        ended.append(marked.where("done"))
        marked, level = marked.where("NOT done").drop("done"), level + 1
    return reduce(DataFrame.unionByName, ended).drop("segments", "done")


def judged_templates(templates: DataFrame, prior_weight: float = 2.0, deviation: float = 1.96) -> DataFrame:
    """``purity`` of each ``host`` and ``template``, the smoothed share of blocked URLs among its labelled ones, and their number, ``evidence``.

    A template whose share differs from its host's by less than ``deviation``
    standard errors takes part in the host's common share. One without labelled
    URLs takes the evidence of the templates that read the same on other hosts.
    Where those have none either, its purity is the share of all hosts, on no evidence.
    """
    each = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    host = each.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    prior = each.agg(F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share"))
    share = F.coalesce(F.try_divide("host_blocked", "host_labelled"), F.lit(0.0))
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.try_divide("blocked", "labelled") - share) <= deviation * error)
    group = F.when(alike, F.lit("")).otherwise(F.col("template"))
    grouped = each.join(host, "host").withColumn("branch", group)
    pooled = grouped.groupBy("host", "branch").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    elsewhere = each.groupBy("template").agg(F.sum("labelled").alias("same_labelled"), F.sum("blocked").alias("same_blocked"))
    labelled, blocked = (F.when(F.col("all_labelled") > 0, F.col(f"all_{kind}")).otherwise(F.col(f"same_{kind}")) for kind in ("labelled", "blocked"))
    common = F.coalesce(prior.scalar(), F.lit(0.0))
    purity = (blocked + prior_weight * common) / (labelled + prior_weight)
    return grouped.join(pooled, ["host", "branch"]).join(elsewhere, "template").select("host", "template", purity.alias("purity"), labelled.alias("evidence"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, most_blocked: float = 0.9) -> DataFrame:
    """``host``, ``path``, fitting ``rule``, ``verdict``, ``template`` and ``purity`` of every page's URL.

    A rule decides where one fits. Else a URL is blocked if its template's purity
    is above ``most_blocked``. A template without labelled URLs, here or on other
    hosts, has no purity and blocks nothing. URLs without a host are judged by templates like any host's.
    Repeated pages are judged each on its own.
    """
    host, path = url_parts()
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"found": longest_rule(rules), "shape": F.regexp_replace("path", "[0-9]+", "#")})
    counted = parts.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("found").alias("labelled"), F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    templates = checkpointed(path_templates(counted))
    purity = F.when(F.col("evidence") > 0, F.col("purity")).alias("purity")
    judged = templates.select("host", "shape", "template").join(judged_templates(templates), ["host", "template"]).select("host", "shape", "template", purity)
    learned = F.when(F.col("purity") > most_blocked, "block").otherwise("allow")
    return parts.join(judged, ["host", "shape"], "left").select("page_id", "host", "path", F.col("found.place").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "template", "purity")


def urls_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(read_table(spark, folder, "pages"))
