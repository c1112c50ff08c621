"""Blocking of urls by a tree of path templates that is learned per host.

Rules name hosts and paths to block or allow. Pages that a rule covers are labelled by it, and the labels teach a tree of
templates for each host, which judges the pages that no rule covers:

* Digits in a path segment are a wildcard from the start, so ``/en/7817`` and ``/en/12`` share the template ``/en/#``.
* Level by level, a branch stays apart only if enough pages take it and its share of blocked pages differs from its
  parent's by more than chance. All other branches are alike and merge into one wildcard branch.
* A template ends where no branch below it can stay apart: its pages are all blocked or all not, or too few go deeper.
* A template's purity is its share of blocked pages, smoothed towards its parent's. One that holds all pages of its
  parent keeps the parent's purity, so no page counts twice. Templates above a threshold are blocked. Pages without a label count as not blocked, so a template needs labels of its own to be rejected.

Pages are counted per template before any join, so a host with very many pages is a few rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import cut_lineage


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # covers its subdomains
    path: str = "/"  # what the path starts with



def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that covers a page, as a struct of its text and verdict; null if none does."""
    found = F
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        covers = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = found.when(covers, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found.otherwise(F.lit(None)) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def templates(counts: DataFrame, least_pages: int = 5, smoothing: float = 5.0) -> DataFrame:
    """Purity of each counted path: ``host, parts, template, purity`` from ``host, parts, pages, blocked``."""
    def deeper(level: int) -> Column:
        return F.when(F.size("parts") > level, F.col("pages")).otherwise(0)

    # With four pages or fewer going deeper, neither they nor the rest can differ from the whole by two errors.
    can_split = (F.col("bad") > 0) & (F.col("bad") < F.col("held")) & (F.col("deeper") >= min(5, least_pages))
    whole = counts.groupBy("host").agg(F.sum("pages").alias("held"), F.sum("blocked").alias("bad"),
                                       F.sum(deeper(0)).alias("deeper"))
    tree = cut_lineage(counts.join(whole, "host").select(
        "host", "parts", "pages", "blocked", F.lit("").alias("template"), "held", "bad",
        (F.col("bad") / (F.col("held") + smoothing)).alias("purity"), can_split.alias("open")), "templates")
    ended, level = tree.filter("not open"), 0
    while not (tree := tree.filter("open")).isEmpty():
        tree = tree.withColumn("part", F.coalesce(F.get("parts", F.lit(level)), F.lit("")))
        branch = tree.groupBy("host", "template", "part").agg(
            F.sum("pages").alias("n"), F.sum("blocked").alias("blocked"), F.sum(deeper(level + 1)).alias("deeper"),
            F.first("purity").alias("parent"), F.first("held").alias("above"),
            F.first(F.col("bad") / F.col("held")).alias("usual"))
        error = F.sqrt(F.greatest(F.col("usual") * (1 - F.col("usual")), F.lit(0.01)) / F.col("n"))
        apart = (F.col("n") >= least_pages) & (F.abs(F.col("blocked") / F.col("n") - F.col("usual")) > 2 * error)
        branch = branch.withColumn("next", F.when(apart, F.col("part")).otherwise("*"))
        merged = branch.groupBy("host", "template", "next").agg(
            F.sum("n").alias("held"), F.sum("blocked").alias("bad"), F.sum("deeper").alias("deeper"),
            F.first("parent").alias("parent"), F.first("above").alias("above"))
        smooth = F.when(F.col("held") == F.col("above"), F.col("parent")).otherwise(
            (F.col("bad") + smoothing * F.col("parent")) / (F.col("held") + smoothing))
        known = branch.select("host", "template", "part", "next").join(
            merged.select("host", "template", "next", "held", "bad", smooth.alias("purity"), can_split.alias("open")),
            ["host", "template", "next"])
        tree = cut_lineage(tree.drop("held", "bad", "purity", "open").join(known, ["host", "template", "part"]).select(
            "host", "parts", "pages", "blocked", F.concat("template", F.lit("/"), "next").alias("template"), "held", "bad",
            "purity", "open"), "templates")
        ended, level = ended.union(tree.filter("not open")), level + 1
    return ended.select("host", "parts", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """Allow or block every page: by the longest rule that covers it, else by its host's path templates.

    Returns the id column, ``host``, ``path``, ``rule`` (null without one), ``verdict``, ``template`` and ``purity`` (the
    template's smoothed share of blocked pages). A template covers all paths below it, an empty one the whole host. A null url, or one without ``://``, has an empty host and path. Repeated
    rows are judged alike, and each counts as a page.
    """
    read = pages.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"))
    read = read.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.regexp_replace(s, "[0-9]+", "#"))
    read = read.withColumn("found", match_rule(rules, F.col("host"), F.col("path"))).withColumn("parts", parts)
    counts = read.groupBy("host", "parts").agg(F.count("*").alias("pages"),
                                               F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    learned = templates(cut_lineage(counts, "path-counts"))
    return read.join(learned, ["host", "parts"], "left").select(
        F.col("id").alias(id_column), "host", "path", "found.rule", F.coalesce(
            "found.verdict", F.when(F.col("purity") > threshold, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")
