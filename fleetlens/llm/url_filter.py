"""Filters pages by URL using explicit rules, falling back to the host's link graph reputation if no rule matches.

The rules also provide the seeds. Trust is personalized PageRank propagated from allowed hosts along outbound links.
Distrust is propagated from blocked hosts along reversed links, since a host controls what it links to but not what
links to it. Both are computed in the same Spark joins, over one row per pair of linked hosts.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.actions import cached
from fleetlens.llm.expressions import text_or_empty, with_column_no_pushdown
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize, release

_SOURCE_KEY = ["host", "trusting"]
_SALTED_SOURCE_KEY = [*_SOURCE_KEY, "lane"]
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
# Captures an href that includes a host, starting at the "//". Relative links stay on the same host and are skipped.
_ANCHOR_HREF_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?(//[^\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    max_distrust: float = 0.4,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``. The
    longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    distrust exceeds both ``max_distrust`` and its trust.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    ``html`` has no links, and ``html`` is never truncated. Every row gets a result, including duplicates. Other
    columns are ignored, and empty input yields empty output.
    """
    parsed = _locate(pages.select("page_id", "url", "html"), rules)
    links = materialize(_extract_host_links(parsed, rules))
    seeds = _compute_seed_scores(parsed, links)
    host_scores = rank_hosts(
        links.select("source", "target"), seeds, damping=damping, tolerance=tolerance
    )
    release(links)

    scored = lookup_join(parsed.drop("html"), host_scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    graph_verdict = F.when(
        F.col("distrust") > F.greatest("trust", F.lit(max_distrust)), "block"
    ).otherwise("allow")
    verdict = F.coalesce("verdict", graph_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def rank_hosts(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
    lane_arcs: int = 100_000,
) -> DataFrame:
    """Propagate ``seeds`` (``host``, ``trust``, ``distrust``) over distinct ``edges`` (``source``, ``target``).

    A host's score is its seed plus ``damping`` times its neighbors' contributions. Each host splits its trust evenly
    across its outbound links and its distrust evenly across its inbound links. This is personalized PageRank in units
    of one seed, so thresholds are independent of graph size.

    Each iteration propagates only the previous iteration's delta, and adds at most ``damping`` times as much.
    Iteration stops once all remaining deltas could not add more than ``tolerance`` of one seed, even if concentrated
    on a single host. Every score is therefore within ``tolerance`` of the exact value, and the iteration count grows
    at most logarithmically with the number of seeds. Unreached hosts are omitted.

    The arcs (directed edges) are partitioned once and cached, so each iteration shuffles only scores. To limit skew,
    a hub's arcs are salted into buckets (the ``lane`` column) of about ``lane_arcs``, and its score is replicated to
    each bucket.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            f"Need 0 <= damping < 1 and tolerance > 0, got {damping} and {tolerance}"
        )
    arcs = edges.selectExpr(
        "stack(2, source, true, target, target, false, source) AS (host, trusting, receiver)"
    )
    degrees = (
        arcs.groupBy(_SOURCE_KEY)
        .count()
        .withColumn("lanes", F.expr(f"(count - 1) div {lane_arcs} + 1"))
    )
    hubs = materialize(degrees.where("lanes > 1").drop("count"))
    weight_and_salt = {
        "share": damping / F.col("count"),
        "lane": F.expr("pmod(xxhash64(receiver), lanes)"),
    }
    arcs = materialize(
        lookup_join(arcs, degrees, _SOURCE_KEY)
        .withColumns(weight_and_salt)
        .drop("count", "lanes")
    )
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    initial = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (trusting, gain)",
    )
    scores = materialize(initial.where("gain > 0").withColumn("total", F.col("gain")))
    with cached(
        arcs.repartition(num_partitions, *_SALTED_SOURCE_KEY).sortWithinPartitions(
            _SALTED_SOURCE_KEY
        )
    ) as cached_arcs:
        while (
            max(scores.select(_trust_sum_aggregates("gain")).fillna(0).first())
            * damping
            / (1 - damping)
            > tolerance
        ):
            previous_scores, scores = scores, materialize(
                _spread(scores, cached_arcs, hubs)
            )
            release(previous_scores)

    host_scores = materialize(
        scores.groupBy("host").agg(*_trust_sum_aggregates("total"))
    )
    release(arcs, hubs, scores)
    return host_scores


def _spread(scores: DataFrame, arcs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Propagate each host's latest delta (``gain``) along its arcs and add it to the receivers' ``total``."""
    active = lookup_join(scores.where("gain > 0"), hubs, _SOURCE_KEY, "left")
    salted = active.withColumn(
        "lane", F.expr("explode(sequence(0L, coalesce(lanes, 1) - 1))")
    )
    contributions = arcs.join(salted, _SALTED_SOURCE_KEY).selectExpr(
        "receiver", "trusting", "gain * share", "gain * share"
    )
    combined = scores.withColumn("gain", F.lit(0.0)).union(contributions)
    return combined.groupBy(_SOURCE_KEY).agg(
        F.sum("gain").alias("gain"), F.sum("total").alias("total")
    )


def _trust_sum_aggregates(column: str) -> list[Column]:
    return [
        F.expr(f"sum(IF(trusting, {column}, 0)) AS trust"),
        F.expr(f"sum(IF(trusting, 0, {column})) AS distrust"),
    ]


def _locate(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Replace ``url`` with its parsed ``host`` and ``path``, and add the matching ``rule`` and its ``verdict``."""
    url = text_or_empty("url")
    host = F.col("place.host")
    path = F.col("place.path")
    lower_host = F.translate(
        F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    url_parts = F.struct(
        lower_host.alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )

    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    best_match = F.coalesce(
        *map(match_rule, by_priority),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    with_rule = with_column_no_pushdown(df, "place", url_parts).withColumn(
        "ruling", best_match
    )
    return with_rule.select(*df.drop("url").columns, "place.*", "ruling.*")


def _extract_host_links(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return one row per pair of linked hosts, with the fractions of its links that the rules allow and block."""
    targets = F.regexp_extract_all(
        F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(_ANCHOR_HREF_PATTERN),
        1,
    )
    anchors = pages.where("host != ''").select(
        F.col("host").alias("source"), F.explode(targets).alias("url")
    )
    parsed = _locate(
        anchors.withColumn("url", F.concat(F.lit(":"), "url")), rules
    ).where("host NOT IN ('', source)")
    return parsed.groupBy("source", F.col("host").alias("target")).agg(
        *_verdict_share_aggregates()
    )


def _compute_seed_scores(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the allowed and blocked fractions of each host's pages, or of its inbound links if it has no pages."""
    crawled = (
        pages.where("host != ''").groupBy("host").agg(*_verdict_share_aggregates())
    )
    means = [F.avg(name).alias(name) for name in ("trust", "distrust")]
    linked = links.groupBy(F.col("target").alias("host")).agg(*means)
    return crawled.union(linked.join(crawled, "host", "left_anti"))


def _verdict_share_aggregates() -> list[Column]:
    return [
        F.expr("avg(int(verdict <=> 'allow')) AS trust"),
        F.expr("avg(int(verdict <=> 'block')) AS distrust"),
    ]
