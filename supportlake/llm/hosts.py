"""Judge web pages by rules for hosts and paths, and by trust that spreads along links between hosts.

Pages that a rule allows make their host a trusted seed, pages that a rule blocks make it a distrusted one. Trust
follows links by personalised PageRank, since good hosts link to good ones. Distrust follows them backwards, since
who links to bad hosts is suspect. A page without a rule is judged by its host's share of distrust.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import once, saved

DAMPING = 0.85
LEAST_CHANGE = 1e-4
MOST_DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\shref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*+:)?//([^/?#"'\s>]++)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, and the longest rule that fits with its verdict, or nulls; ``html`` is kept."""
    host, path = host_and_path(F.col("url"))
    found = once(pages.select("page_id", "url", "html"), host=host, path=path)
    chosen = F.lit(None).cast("struct<rule:string,ruled:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        answer = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruled"))
        chosen = F.when(rule.fits(F.col("host"), F.col("path")), answer).otherwise(chosen)
    return once(found, chosen=chosen).select("page_id", "host", "path", "chosen.*", "html")


def host_links(pages: DataFrame) -> DataFrame:
    """How many pages of a host link to another host: ``source``, ``target``, ``pages``."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda h: F.translate(h, UPPER, LOWER)))
    return (
        pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .where("source <> target AND source <> ''")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of all hosts that a seed reaches.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``seed``, on one scale for both kinds. Rounds go on
    until scores hardly change; each is written to the shared folder. They end, since every round's change is at most
    ``DAMPING`` times the one before. Score at a host without links on is lost.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "pages")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "pages")
    edges = forward.unionByName(backward)
    totals = edges.groupBy("kind", "host").agg(F.sum("pages").alias("total"))
    edges = saved(
        edges.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("pages") / F.col("total")).alias("share")),
        "host-edges",
    )
    seeds = saved(seeds, "host-seeds")
    scores = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    change = 1.0
    while change >= LEAST_CHANGE:
        passed = scores.join(edges, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
        )
        restarted = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
        before = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        after = passed.unionByName(restarted).withColumn("before", F.lit(0.0))
        summed = after.unionByName(before).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before"))
        rounds = saved(summed, "host-scores")
        scores = rounds.select("kind", "host", "score")
        change = rounds.agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("change")).first()["change"] or 0
    of = {kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) for kind in ("trust", "distrust")}
    return scores.groupBy("host").agg(*(total.alias(kind) for kind, total in of.items()))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    The longest rule that fits decides. Without one, a page is blocked when distrust makes up more than
    ``most_distrust`` of its host's score, and allowed otherwise, also when the host is unknown. A page that a rule
    judges weighs the same in both kinds of score, so hosts without links are judged by their own pages alone. Repeated
    rows stay and count each time; an empty table gives an empty result.
    """
    ruled = apply_rules(pages, rules)
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust")
    counted = ruled.where("ruled IS NOT NULL AND host <> ''").groupBy(kind.alias("kind"), "host").count()
    counted = saved(counted, "ruled-hosts")
    total = counted.agg(F.sum("count")).first()[0] or 1
    seeds = counted.select("kind", "host", (F.col("count") / total).alias("seed"))
    scores = spread_trust(seeds, saved(host_links(ruled), "host-links"))
    suspect = saved(
        scores.where(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("judged")),
        "suspect-hosts",
    )
    return ruled.drop("html").join(suspect, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "judged", F.lit("allow")).alias("verdict")
    )
