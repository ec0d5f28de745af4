"""URL verdicts from host rules, and from the link graph where no rule fits.

Hosts whose pages the rules allow pass trust along their links to other hosts, as in
PageRank that restarts at them. Hosts whose pages are blocked pass distrust against the
direction of links, to those who link to them. A host's score is the share of its own
pages that the rules judge so, plus a part of what it receives. (This is personalised
PageRank times a constant.)

All steps are DataFrame operations. The graph holds one edge per pair of hosts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.staging import read_table, staged

ROUNDS = 12
ROUNDS_PER_STAGE = 4
FOLLOW = 0.7
BLOCK_FROM = 0.5


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def lower(text: Column) -> Column:
    """A-Z as a-z."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched(rules: list[Rule], host: Column, path: Column, result) -> Column:
    """``result`` of the longest rule that fits, else null. Rules are few: they become one expression."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(result(rule))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Number of links per pair of hosts, from ``host`` and ``html``.

    Only links to other hosts count, so relative ones do not.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\b(?:href|src)\s*=\s*["']?([^"'\s>]+)"""), F.lit(1)))
    links = pages.where("host <> ''").select("host", target.alias("link"))
    absolute = F.regexp_extract("link", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    outward = links.select(F.col("host").alias("source"), lower(absolute).alias("target")).where("target <> '' and target <> source")
    return outward.groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Host, trust and distrust after ``rounds`` steps over the links.

    ``seeds`` has host, trust and distrust, from 0 to 1. A host hands on ``FOLLOW`` of its
    trust over its outgoing links and of its distrust over its incoming ones, by their
    number. Every ``ROUNDS_PER_STAGE`` steps the scores are written to the shared folder.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "n")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"), "n")
    edges = forward.unionByName(back)
    totals = edges.groupBy("kind", "giver").agg(F.sum("n").alias("all"))
    edges = staged(edges.join(totals, ["kind", "giver"]).select("kind", "giver", "taker", (F.col("n") / F.col("all")).alias("share")), "host-edges")
    start = staged(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")), "host-seeds")
    own = start.select("kind", "host", F.col("seed").alias("score"))
    scores = own
    for step in range(1, rounds + 1):
        passed = scores.where("score > 0").withColumnRenamed("host", "giver").join(edges, ["kind", "giver"]).select(
            "kind", F.col("taker").alias("host"), (F.col("score") * F.col("share") * FOLLOW).alias("score")
        )
        scores = passed.unionByName(own).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % ROUNDS_PER_STAGE == 0 or step == rounds:
            scores = staged(scores, "host-scores")
    score = [F.max(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return scores.groupBy("host").agg(*score)


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): host, path, rule, verdict, trust and distrust.

    Without a rule, a page is blocked if its host's distrust is at least ``BLOCK_FROM`` and
    above its trust. Pages without a host are allowed unless a rule fits. Rows that repeat
    are judged each. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    host, path = F.col("host"), F.col("path")
    judged = placed.select(
        "page_id", "host", "path", matched(rules, host, path, lambda r: r.host + r.path).alias("rule"),
        matched(rules, host, path, lambda r: r.verdict).alias("ruled"),
    )
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("distrust"),
    )
    scores = propagate(host_links(placed), seeds)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    spread = F.when((distrust >= BLOCK_FROM) & (distrust > trust), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", spread).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )


#: Rules of ``page_verdicts``.
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all pages by the rules above and the links between their hosts."""
    return judge_pages(read_table(spark, folder, "pages"), RULES)
