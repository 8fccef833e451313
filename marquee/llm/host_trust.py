"""URL verdicts from rules and from trust that spreads over links between hosts.

A rule names a host and the start of a path; it holds for the host and all its
subdomains, and the longest rule that fits decides.  Where no rule fits, the
host's place in the link graph does: a personalised PageRank carries trust
from hosts with allowed pages along their links, and another carries distrust
from hosts with blocked pages against the links, to those that link there.
Both count in pages, so that a host's distrust can be held against its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host followed by the start of a path, like ``example.com/en/``."""

    site: str
    allow: bool


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``allow``, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: -len(r.site)):
        site, slash, start = rule.site.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule.site).alias("rule"), F.lit(rule.allow).alias("allow"))))
    return F.coalesce(*fitting)


def host_links(pages: DataFrame, host: str, html: str = "html") -> DataFrame:
    """``src``, ``dst`` and the share of ``src``'s links to other hosts that go to ``dst``."""
    links = pages.select(
        F.col(host).alias("src"),
        F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))).alias("dst"),
    ).withColumn("dst", F.translate("dst", UPPER, LOWER))
    return links.where("src != dst and src != ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread_trust(hosts: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from the pages allowed and blocked by rule.

    ``hosts`` has ``host``, ``allowed`` and ``blocked``.  What a host passes on
    is shared out by its number of links; a host without links passes nothing
    on and keeps what it has.  Each round shrinks what is still to come by the
    damping factor, so the number of rounds follows from the tolerance, as a
    share of all seeds; they end early once nothing changes.
    """
    # Trust runs along the links, distrust against them.
    both = links.select("src", "dst", "n", F.lit(True).alias("along")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n", F.lit(False).alias("along"))
    )
    total = both.groupBy("src", "along").agg(F.sum("n").alias("total"))
    edges = cut_lineage(
        both.join(total, ["src", "along"]).select("src", "dst", "along", (F.col("n") / F.col("total")).alias("share"))
    )
    seeds = hosts.select("host", F.col("allowed").cast("double").alias("t0"), F.col("blocked").cast("double").alias("d0"))
    # Hosts that are linked to but have no page of their own take part as well.
    seeds = seeds.unionByName(edges.selectExpr("dst as host", "0D as t0", "0D as d0"))
    ends = edges.groupBy(F.col("src").alias("host")).agg(
        F.bool_or("along").alias("gives_trust"), F.bool_or(~F.col("along")).alias("gives_distrust")
    )
    seeds = cut_lineage(
        seeds.groupBy("host").agg(F.sum("t0").alias("t0"), F.sum("d0").alias("d0")).join(ends, "host", "left")
    )
    # A host that passes nothing on keeps its whole seed; the others keep the undamped part.
    own_trust = F.when(F.col("gives_trust"), 1 - damping).otherwise(1.0) * F.col("t0")
    own_distrust = F.when(F.col("gives_distrust"), 1 - damping).otherwise(1.0) * F.col("d0")
    ranks = seeds.select("host", own_trust.alias("trust"), own_distrust.alias("distrust"))
    if edges.isEmpty():
        return ranks
    moving = seeds.select("host", F.col("t0").alias("trust"), F.col("d0").alias("distrust"))
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        sent = edges.join(moving, edges["src"] == moving["host"]).groupBy(F.col("dst").alias("host")).agg(
            F.sum(F.when(F.col("along"), damping * F.col("share") * F.col("trust")).otherwise(0.0)).alias("trust"),
            F.sum(F.when(~F.col("along"), damping * F.col("share") * F.col("distrust")).otherwise(0.0)).alias("distrust"),
        )
        moving = cut_lineage(sent.where("trust > 0 or distrust > 0"))
        if moving.isEmpty():
            break
        arrived = moving.join(ends, "host", "left").select(
            "host",
            (F.when(F.col("gives_trust"), 1 - damping).otherwise(1.0) * F.col("trust")).alias("trust"),
            (F.when(F.col("gives_distrust"), 1 - damping).otherwise(1.0) * F.col("distrust")).alias("distrust"),
        )
        ranks = cut_lineage(
            ranks.unionByName(arrived).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        )
    return ranks


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5, id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every page.

    Without a rule, a page is blocked when its host's distrust exceeds its trust
    and reaches ``threshold`` per page of the host.  A page without a host has
    neither and is allowed, as is any host the links say nothing about.
    """
    host, path = url_host(pages[url]), url_path(pages[url])
    sites = pages.select(
        pages[id].alias("page_id"), host.alias("host"), path.alias("path"), longest_rule(host, path, rules).alias("found")
    )
    counts = sites.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("found.allow")).alias("allowed"),
        F.count_if(~F.col("found.allow")).alias("blocked"),
    )
    counts = cut_lineage(counts)
    links = cut_lineage(host_links(pages.select(host.alias("host"), pages[html].alias("html")), "host"))
    ranks = spread_trust(counts, links)
    scores = cut_lineage(counts.select("host", "pages").join(ranks, "host"))
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= threshold * F.col("pages")) & (F.col("host") != "")
    allowed = F.coalesce(F.col("found.allow"), ~bad, F.lit(True))
    return sites.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), "trust", "distrust",
    )
