"""Allow or block web pages by rules and, where no rule fits, by what is known of pages with similar addresses.

Each host's paths form a tree. A segment keeps its own branch only if it is common and
its known pages are blocked clearly more or less often than those of its siblings; all
others share a wildcard. A segment that a rule names always keeps its own branch, as the
rule says nothing about the segments beside it. The templates that result are blocked if most of
their known pages are, after smoothing, so a few known pages or none never block a template.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.storage import Scratch
from repolens.sources.tables import read_table

DEPTH = 3  # segments that a template tells apart; the rest of a path is under the last one
LEAST_PAGES = 5  # known pages that a branch of its own needs
LEAST_DIFFERENCE = 2.0  # standard errors between a branch and its siblings
PRIOR_PAGES = 10.0  # a template's share is smoothed as if it had so many more known pages
PRIOR_SHARE = 0.2  # of which this share is blocked
HOT_SHARE = 0.001  # a branch with a larger share of all pages is spread over tasks; there are fewer than 1,000
SPREAD = 64  # tasks for the pages of such branches
LEAST_WORDS = 20  # words that a page needs for a judgement on its text
JUNK_SYMBOLS = 0.1  # symbols for each word from which a text is junk


class Rule(NamedTuple):
    host: str  # the rule is for this host and all its subdomains
    path: str  # and paths that start so
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of an address; both empty for null or without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits the columns host and path; null if none does.

    It comes as (rule, verdict, named), where ``named`` is how many whole segments its path names.
    """
    def fits(rule: Rule) -> Column:
        return (((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}"))
                & F.col("path").startswith(rule.path))

    best = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"),
                                                 F.lit(r.path.count("/") - 1).alias("named")))
                        for r in best])


def junk_page(html: Column) -> Column:
    """Whether the visible text of a page has too many symbols for its words; null for null and for few words."""
    text = F.regexp_replace(
        html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^<>]*+>|&(?!amp;)#?\w{1,31};", " ")
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    words = F.regexp_count(text, F.lit(r"[^\s]++"))
    return F.when(words >= LEAST_WORDS, F.regexp_count(text, F.lit(r"[#$%&*]")) >= JUNK_SYMBOLS * words)


def _look_up(pages: DataFrame, facts: DataFrame, keys: list[str], value: str, all_pages: int) -> DataFrame:
    """``pages`` with the column ``value`` that ``facts`` (keys, value, pages) holds for their keys, which are not null.

    The few keys with very many pages are sent to every task, and their pages are spread in the shuffle for the rest.
    """
    hot = F.col("pages") > HOT_SHARE * all_pages
    known = facts.where(hot).select(*keys, F.struct(value).alias("hot"))
    place = F.when(F.col("hot").isNotNull(), 1 + F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD))).otherwise(F.lit(0).cast("long"))
    # Always 0, but no literal: Spark would take that out of the join's keys and not spread the pages.
    zero = F.pmod("pages", F.lit(1)).cast("long")
    rest = facts.where(~hot).select(*keys, zero.alias("place"), F.col(value).alias("cold"))
    return (pages.join(F.broadcast(known), keys, "left").withColumn("place", place).join(rest, [*keys, "place"], "left")
            .withColumn(value, F.coalesce(f"hot.{value}", "cold")).drop("hot", "cold", "place"))


def add_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """``pages`` with ``template``; the branches of each level are written, so that the next ones need not count them again.

    They have page_id, host, path, blocked (true, false or null if not known) and named, the number of
    leading segments that the page's rule names, or null.
    """
    all_pages = pages.count()
    # A path that has ended gets a segment that no path can hold.
    segment = F.coalesce(F.get(F.split("path", "/"), F.col("level")), F.lit("/"))
    known, blocked = F.count("blocked"), F.count(F.when(F.col("blocked"), 1))
    out = pages.withColumn("template", F.lit(""))
    for level in range(1, DEPTH + 1):
        out = out.withColumn("level", F.lit(level)).withColumn("segment", segment).drop("level")
        nodes = scratch.keep(out.groupBy("host", "template", "segment").agg(
            F.count(F.lit(1)).alias("pages"), known.alias("known"), blocked.alias("bad"), F.coalesce(F.max("named") >= level, F.lit(False)).alias("by_name")),
            f"branches-{level}")
        total = nodes.groupBy("host", "template").agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
        rest = F.col("all_known") - F.col("known")
        share = (F.col("all_bad") + 1) / (F.col("all_known") + 2)
        gap = F.abs((F.col("bad") + 1) / (F.col("known") + 2) - (F.col("all_bad") - F.col("bad") + 1) / (rest + 2))
        error = F.sqrt(share * (1 - share) * (1 / (F.col("known") + 2) + 1 / (rest + 2)))
        own = nodes.join(total, ["host", "template"]).select("host", "template", "segment", "pages", (
            F.col("by_name") | (F.col("known") >= LEAST_PAGES) & (gap >= LEAST_DIFFERENCE * error)).alias("own"))
        step = (F.when(F.col("segment") == "/", "").when(F.col("own"), F.concat(F.lit("/"), "segment"))
                .otherwise("/*"))
        out = _look_up(out, own, ["host", "template", "segment"], "own", all_pages).withColumn(
            "template", F.concat("template", step)).drop("segment", "own")
    return out


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...], known: Column | None = None) -> DataFrame:
    """Verdicts on pages (page_id, url).

    The pages that rules judge teach the templates, and so do all others for which ``known``, a column over ``urls``,
    is true (a bad page) or false (a good one). Without any known page that is bad, no template is blocked.

    Returns page_id, host, path, rule, verdict (allow or block), template and blocked_share,
    the smoothed share of blocked pages of the template. Addresses without a host share one template.
    Repeated rows are judged, and count, each on its own; an empty table gives an empty one.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    bad = F.lit(None).cast("boolean") if known is None else known
    ruled = urls.select("page_id", host.alias("host"), path.alias("path"), bad.alias("bad")).withColumn(
        "by_rule", longest_rule(rules))
    # Written once, as every level of the tree reads it again.
    scratch = Scratch(urls.sparkSession, "urls")
    narrow = scratch.keep(ruled.select(
        "page_id", "host", "path", "by_rule", F.coalesce(F.col("by_rule.verdict") == "block", "bad").alias("blocked"),
        "by_rule.named"), "pages")
    pages = add_templates(narrow, scratch)
    shares = scratch.keep(pages.groupBy("host", "template").agg(F.count(F.lit(1)).alias("pages"), (
        (F.count(F.when(F.col("blocked"), 1)) + PRIOR_PAGES * PRIOR_SHARE)
        / (F.count("blocked") + PRIOR_PAGES)).alias("blocked_share")), "templates")
    return _look_up(pages, shares, ["host", "template"], "blocked_share", narrow.count()).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on the address of every page; pages without a rule are known by their text."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url", "html"), RULES, junk_page(F.col("html")))
