"""Judging urls by rules and, where no rule fits, by the company their host keeps.

Trust spreads along the links between hosts from hosts that rules allow; distrust spreads
against them from blocked ones, since who links to a bad host is suspect. Both are personalised
PageRanks. A host with more distrust than trust is blocked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of an absolute link in a page.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Share of a host's score that its links pass on.
DAMPING = 0.85


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, else null. A rule ``host/path`` fits the host and its
    subdomains where the url's path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links): how often pages of a host link to another host."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.where("host != ''").select(F.col("host").alias("source"), targets.alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER)).where("source != target")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(spark: SparkSession, links: DataFrame, seeds: DataFrame, precise: float = 1e-4) -> DataFrame:
    """(host, kind, score): personalised PageRank of every host reached from ``seeds``
    (host, kind, score), along the links for kind ``trust`` and against them for ``distrust``.

    Each pass carries what hosts gained in the last one a link further, where that is more than
    ``precise`` of a seed's score of 1. A gain shrinks with each link, so there are some 60 passes at
    most, however long the chains of links are, and seeds elsewhere change nothing.
    """
    one_way = [
        links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links"),
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links"),
    ]
    steps = one_way[0].union(one_way[1])
    total = steps.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    steps = stored(spark, steps.join(total, ["kind", "host"]).withColumn("share", F.col("links") / F.col("total")), "host_links")
    own = (F.col("score") * (1 - DAMPING)).alias("score")
    ranks = stored(spark, seeds.select("host", "kind", own, own.alias("gain")), "ranks")
    while not ranks.where(F.col("gain") > precise).isEmpty():
        gain = F.col("gain") * F.col("share") * DAMPING
        passed = steps.join(ranks.where(F.col("gain") > precise), ["kind", "host"]).select(
            F.col("next").alias("host"), "kind", gain.alias("score"), gain.alias("gain")
        )
        both = ranks.withColumn("gain", F.lit(0.0)).union(passed)
        ranks = stored(spark, both.groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("gain").alias("gain")), "ranks")
    return ranks.drop("gain")


def judge_urls(spark: SparkSession, pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rule`` is the longest rule that fits, or null; ``verdict`` is ``allow`` or ``block``: the
    rule's, else that of the host's scores. A rule in both lists blocks. A host is a
    blocked seed if rules block most of its urls, else a trusted one if they allow any. Without links to or from a seed, and for
    urls without a host, the verdict is allow. Null urls have an empty host and path; null html
    has no links; repeated rows are judged each; other columns are ignored.
    """
    url = F.col("url")
    judged = pages.select("page_id", "html", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    judged = judged.withColumn("by_rule", by_rule)

    share = lambda verdict: F.avg(F.when(F.col("by_rule") == verdict, 1).otherwise(0))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    kind = F.when(F.col("bad") > 0.5, "distrust").when(F.col("good") > 0, "trust")
    seeds = hosts.select("host", kind.alias("kind")).where("kind is not null")
    ranks = propagate(spark, host_links(judged), seeds.withColumn("score", F.lit(1.0)))
    signed = F.when(F.col("kind") == "distrust", F.col("score")).otherwise(-F.col("score"))
    bad = ranks.groupBy("host").agg(F.sum(signed).alias("excess")).where("excess > 0").select("host", F.lit("block").alias("by_links"))
    bad = stored(spark, bad, "distrusted")
    verdict = F.coalesce("by_rule", "by_links", F.lit("allow")).alias("verdict")
    return judged.drop("html").join(bad, "host", "left").select("page_id", "host", "path", "rule", verdict)
