"""URL filters: host and path rules first, then trust and distrust spread over links between hosts.

Hosts with most of their pages allowed by rules are trusted seeds, hosts with most blocked are blocked
seeds. Trust follows
links from the trusted seeds (who good hosts link to is likely good); distrust follows them
backwards from the blocked ones (who links to bad hosts is likely bad). Both are personalised
PageRank over host edges, and each host is judged by comparing the two. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of each absolute or protocol-relative link or resource of a page.
LINKS = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def host_rules(hosts: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """(host, rules): for each host that has any, the rules for it or a domain above it, longest first."""
    spark = hosts.sparkSession
    table = spark.createDataFrame(
        [(r.host, len(r.host + r.path), r.host + r.path, r.path, r.verdict) for r in rules],
        "domain string, size int, rule string, rule_path string, verdict string",
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = hosts.select("host", F.explode(domains).alias("domain")).join(table, "domain")
    order = F.struct((-F.col("size")).alias("order"), "rule", "rule_path", "verdict")
    return fitting.groupBy("host").agg(F.array_sort(F.collect_set(order)).alias("rules"))


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """(source, target, weight): how many links lead from one host to another, own links left out.

    Hosts are written as in page URLs, with a port or user name if there is one.
    """
    linked = pages.select(
        F.col("host").alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINKS), F.lit(1))).alias("target")
    )
    linked = linked.select("source", F.translate("target", UPPER, LOWER).alias("target"))
    outward = (F.col("source") != F.col("target")) & (F.col("source") != "") & (F.col("target") != "")
    return linked.filter(outward).groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float, follow: float = 0.85) -> DataFrame:
    """(kind, host, rank): personalised PageRank of both kinds of seeds, as far as links carry it.

    ``seeds`` has a kind (trust or distrust), a host and its share of that kind. Trust follows the
    links, distrust goes against them. Steps go on until all that is left to add to the ranks together
    is under ``tolerance``. Each step is written to the shared work folder.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight")
    steps = forward.union(backward)
    totals = steps.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    steps = materialize(
        steps.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("weight") / F.col("total")).alias("share")), "hosts"
    )
    start = seeds.select("kind", "host", (F.col("share") * (1 - follow)).alias("rank"))
    if steps.isEmpty():
        return start
    # What arrived in the last step is what moves on in the next one.
    ranks, moving = start.withColumn("moving", F.col("rank")), 1.0
    while moving * follow / (1 - follow) >= tolerance:
        arriving = F.col("moving") * F.col("share") * follow
        moved = ranks.filter("moving > 0").join(steps, ["kind", "host"]).select("kind", F.col("to").alias("host"), arriving.alias("rank"), arriving.alias("moving"))
        summed = ranks.withColumn("moving", F.lit(0.0)).union(moved).groupBy("kind", "host")
        ranks = materialize(summed.agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving")), "hosts")
        moving = ranks.agg(F.sum("moving")).first()[0] or 0.0
    return ranks.drop("moving")


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], id: str = "page_id", url: str = "url", html: str = "html", least_share: float = 0.1
) -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) for every page.

    A fitting rule decides, the longest first. Otherwise the host decides: it is blocked if its
    distrust exceeds its trust and is at least ``least_share`` of an average host's rank. Pages
    without a host, and hosts that no link connects to a seed, are allowed. Null URLs and pages
    count as empty; repeated rows each give a row.
    """
    host, path = split_url(F.col(url))
    located = pages.select(F.col(id), host.alias("host"), path.alias("path"))
    counts = located.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    listed = materialize(counts.join(host_rules(counts.select("host"), rules), "host", "left"), "hosts")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    ruled = materialize(
        located.join(listed.select("host", "rules"), "host", "left")
        .withColumn("fit", F.get(fitting, F.lit(0)))
        .select(id, "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled")),
        "pages",
    )
    tally = lambda verdict: F.count(F.when(F.col("ruled") == verdict, 1))
    sites = ruled.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), tally("allow").alias("allowed"), tally("block").alias("blocked"))
    kind = F.when(2 * F.col("allowed") > F.col("pages"), "trust").when(2 * F.col("blocked") > F.col("pages"), "distrust")
    votes = sites.select("host", kind.alias("kind"), F.greatest("allowed", "blocked").alias("votes")).filter(F.col("kind").isNotNull())
    votes = votes.join(votes.groupBy("kind").agg(F.sum("votes").alias("all_votes")), "kind")
    seeds = votes.select("kind", "host", (F.col("votes") / F.col("all_votes")).alias("share"))
    hosts = listed.count()
    # A hundredth of the rank that decides.
    tolerance = 0.01 * max(least_share, 0.001) / max(hosts, 1)
    ranks = spread(host_links(pages.select(host.alias("host"), html), html), seeds, tolerance)
    ranked = ranks.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    judged = ruled.join(ranked, "host", "left").fillna(0.0, ["trust", "distrust"])
    blocked = (F.col("distrust") > F.col("trust")) & (F.col("distrust") * hosts >= least_share) & (F.col("host") != "")
    verdict = F.coalesce("ruled", F.when(blocked, "block").otherwise("allow"))
    return judged.select(id, "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
