"""Filtering urls by rules and by path templates learned for each host.

Rules name a host and the beginning of a path.  For urls without a rule, the
paths of each host form a tree.  Segments that vary, such as article numbers,
become the wildcard ``*``.  Large branches whose labelled urls are blocked about
as often as those of the whole parent are merged as ``+``, apart from it.  A
template is rejected if the smoothed share of blocked urls among its own
labelled ones is high; without any it is never rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Urls that a segment needs to keep its name, and labelled segments that are taken for values of one that varies.
MIN_URLS = 5
#: Standard errors within which a branch counts as blocked as often as its parent.
SIMILAR = 2.0
#: Urls of either label that each template has besides its own, and the share of blocked ones that rejects.
PRIOR_URLS, REJECT = 1, 0.8

#: Verdict for each host and path beginning; a rule holds for all subdomains, and the longest one wins.
LANGUAGE_SECTION_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path without query and fragment; both empty for null or if ``://`` is missing."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)

    ordered = sorted(rules, key=len, reverse=True)
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def _shared(first: Column, last: Column) -> Column:
    """How many segments the first and the last of sorted paths, and so all between them, have in common."""
    differs = F.array_position(F.zip_with(first, last, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(first)).cast("int")


def _literal(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: F.concat(F.lit("/"), s)), "")


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and ``blocked`` (true, false or unlabelled null).

    A template has a literal segment, ``*`` or ``+`` for each level that the
    path has.  Each round decides on one branching of every host's tree;
    segments that all urls of a branch share are passed at once, so long paths
    take no more rounds than short ones unless they branch at every level.
    Segments with few labelled urls keep their names, too, unless their parent
    has many such segments: labels of one section say nothing about the next.
    """
    columns, done = [c for c in urls.columns if c != "template"], []
    # a path starts with a slash or is empty
    segments = F.when(F.col("path") == "", F.array().cast("array<string>")).otherwise(F.split(F.substring("path", 2, 2**31 - 1), "/"))
    urls = urls.withColumn("template", F.lit("")).withColumn("segments", segments).checkpoint()
    small, marked = F.col("urls") < MIN_URLS, F.col("labelled") > 0
    while True:
        deeper = F.size("segments") > 0
        done.append(urls.where(~deeper).select(*columns, "template"))
        urls = urls.where(deeper)
        if urls.isEmpty():
            return reduce(DataFrame.unionByName, done)
        urls = urls.withColumn("segment", F.col("segments")[0]).withColumn("rest", F.slice("segments", 2, 2**31 - 1))
        branches = urls.groupBy("host", "template", "segment").agg(
            F.count("*").alias("urls"),
            F.count("blocked").alias("labelled"),
            F.count_if("blocked").alias("bad"),
            _shared(F.min("rest"), F.max("rest")).alias("shared"),
        )
        branches = branches.checkpoint()
        parents = branches.groupBy("host", "template").agg(
            *(F.sum(c).alias(f"all_{c}") for c in ("urls", "labelled", "bad")), F.count_if(small & marked).alias("marked_segments")
        )
        rate = F.col("all_bad") / F.nullif("all_labelled", F.lit(0))
        error = F.sqrt(rate * (1 - rate) / F.nullif("labelled", F.lit(0)))
        similar = F.abs(F.col("bad") / F.nullif("labelled", F.lit(0)) - rate) <= SIMILAR * error
        alone = F.col("all_urls") == F.col("urls")
        name = (
            F.when(~small & marked & similar & ~alone, "+")
            .when(~small, F.col("segment"))
            .when(marked & (F.col("marked_segments") < MIN_URLS), F.col("segment"))
        )
        # below a parent with so few urls there is nothing to tell apart, so their templates end here
        last = F.col("all_urls") < MIN_URLS
        # small branches without labels can't have names, so they needn't meet their parent
        named = branches.where(~small | marked).join(parents.where(~last), ["host", "template"])
        ends = branches.join(parents.where(last), ["host", "template"])
        named = named.unionByName(ends).select(
            "host", "template", "segment", name.alias("name"), last.alias("last"), F.when(name == F.col("segment"), F.col("shared")).alias("shared")
        )
        jump = F.coalesce(F.when(~F.col("last"), F.col("shared")), F.lit(0))
        step = F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))
        step = F.when(F.col("last"), F.concat(step, F.repeat(F.lit("/*"), F.size("rest")))).otherwise(
            F.concat(step, _literal(F.slice("rest", F.lit(1), jump)))
        )
        left = F.when(F.col("last"), F.array().cast("array<string>")).otherwise(F.slice("rest", jump + 1, F.lit(2**31 - 1)))
        urls = (
            urls.join(named, ["host", "template", "segment"], "left")
            .select(*columns, F.concat("template", F.coalesce(step, F.lit("/*"))).alias("template"), left.alias("segments"))
            .checkpoint()
        )


def judge_urls(pages: DataFrame, rules: dict[str, str], *, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict ``allow`` or ``block`` for every url, with its host, path, rule and template.

    Urls that a rule decides are the labelled examples for the templates of
    their host.  Null urls and those without ``://`` have an empty host and
    path and are judged like others.  Without any examples nothing is rejected.
    """
    host, path = host_and_path(url)
    urls = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    given = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), "allow"))
    urls = path_templates(urls.withColumn("given", given).withColumn("blocked", F.col("given") == "block"))
    purity = (F.count_if("blocked") + PRIOR_URLS) / (F.count("blocked") + 2 * PRIOR_URLS)
    rejected = urls.groupBy("host", "template").agg(purity.alias("purity")).where(F.col("purity") >= REJECT)
    judged = urls.join(rejected, ["host", "template"], "left")
    learned = F.when(F.col("purity").isNotNull(), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(page_id), "host", "path", "rule", F.coalesce("given", learned).alias("verdict"), "template"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the rules for language sections, and what they teach, let through."""
    return judge_urls(tables.read_table(spark, root, "pages"), LANGUAGE_SECTION_RULES)
