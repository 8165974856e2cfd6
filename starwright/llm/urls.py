"""URL verdicts from rules and from trust that spreads over the links between hosts.

Rules decide the pages they fit.  Every other page takes the verdict of its host: trust
spreads along links from hosts whose pages are allowed, distrust spreads against the
links from hosts whose pages are blocked, both as personalised PageRank.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.joins import broadcast_if_small
from starwright.session import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first :// up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as example.com/en/, and fits that
    host and its subdomains.  Of equally long rules the one with the longer host wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"), r)):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, counted over the anchors of all pages."""
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    return pages.select(host_of(F.col("url")).alias("source"), target.alias("target")).withColumn(
        "target", F.translate("target", _UPPER, _LOWER)).where(
        "source <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20,
                 tolerance: float = 1e-4) -> DataFrame:
    """(host, trust, distrust) of every host in `seeds` (host, trust, distrust) or `links`.

    Trust flows from a host to the hosts it links to, distrust from a host to those that
    link to it, each shared out by number of links.  Every round is checkpointed; it
    ends when no score moves by more than `tolerance`.
    """
    checkpoint_root(links.sparkSession)
    ways = [links.select(F.lit(kind).alias("kind"), F.col(a).alias("host"), F.col(b).alias("to"), "links")
            for kind, a, b in (("trust", "source", "target"), ("distrust", "target", "source"))]
    flows = ways[0].union(ways[1])
    flows = flows.join(flows.groupBy("kind", "host").agg(F.sum("links").alias("all")), ["kind", "host"]).select(
        "kind", "host", "to", (damping * F.col("links") / F.col("all")).alias("part")).checkpoint()
    given = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"))
    given = given.union(flows.select("to", "kind", F.lit(0.0))).groupBy("kind", "host").agg(
        F.sum("seed").alias("seed")).withColumn("score", (1 - damping) * F.col("seed"))
    scores = given.checkpoint()
    for _ in range(rounds):
        received = scores.join(flows, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(
            F.sum(F.col("score") * F.col("part")).alias("received"))
        scores = scores.withColumnRenamed("score", "before").join(received, ["kind", "host"], "left").withColumn(
            "score", (1 - damping) * F.col("seed") + F.coalesce("received", F.lit(0.0))).drop(
            "received").checkpoint()
        moved = scores.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = scores.drop("before")
        if not moved or moved <= tolerance:
            break
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) / (1 - damping)
    return scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], threshold: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block), trust and distrust.

    `rules` maps each rule to its verdict.  A host is seeded with the shares of its pages
    that rules allow and block; it is blocked if its distrust exceeds its trust by more
    than `threshold`, so hosts without evidence are allowed.  A null url, or one
    without ://, has an empty host and path.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"),
                         rule_of(host, path, rules).alias("rule"))
    verdicts = F.create_map(*(F.lit(x) for kv in rules.items() for x in kv)) if rules else None
    given = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    share = lambda verdict: F.avg(F.when(given == verdict, 1.0).otherwise(0.0))
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    hosts = spread_trust(host_links(pages), seeds).checkpoint()
    return ruled.join(broadcast_if_small(hosts), "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(given, F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow"))
        .alias("verdict"), "trust", "distrust")
