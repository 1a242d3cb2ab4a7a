"""Test URL rules on handwritten cases and trust propagation against a linear solver. All hosts are fictitious."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from fleetlens.llm import url_filter
from fleetlens.llm.queries import URL_RULES
from fleetlens.llm.url_filter import UrlRule, filter_urls, rank_hosts
from fleetlens.storage import exists
from tests.compare import assert_same_rows
from tests.plans import task_totals


@pytest.fixture
def pages(spark):
    def make_pages(rows):
        return spark.createDataFrame(
            [(i, *row) for i, row in enumerate(rows)],
            "page_id long, url string, html string",
        )

    return make_pages


def test_longest_matching_rule_takes_precedence(pages):
    cases = {
        "http://WWW.Example.NET/en/A?x=/de/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "ftp://net/": ("net", "/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net?/": ("a.net", "", None),
        "http://internet/": ("internet", "/", None),
        "http://É.example.com/de/#x": ("É.example.com", "/de/", "example.com/de/"),
        "x://a.org/fr/y://b.net/": ("a.org", "/fr/y://b.net/", "org/fr/"),
        "a.net/": ("", "", None),
        None: ("", "", None),
    }
    results = sorted(
        filter_urls(pages((url, None) for url in cases), URL_RULES).collect()
    )
    assert [(row.host, row.path, row.rule) for row in results] == list(cases.values())
    assert [row.page_id for row in results if row.verdict == "block"] == [1, 2, 3, 7]


def test_hosts_without_matching_rule_are_classified_by_links(pages):
    rules = [
        UrlRule("block", "spam.test"),
        UrlRule("block", "scam.test"),
        UrlRule("allow", "good.test"),
    ]
    html = {
        "good": '<a class="x" HREF="https://Vouched.test/">',
        "vouched": "<a href='//scam.test/offer'>",
        "farm": "<a href=http://spam.test/>" * 3 + '<a href="/own">',
        "feeder": '<a href="http://farm.test/">',
        "spam": '<a href="http://victim.test/">',
        "victim": '<!-- <a href="http://spam.test/"> --><a data-href="http://spam.test/">',
    }
    pages_df = pages((f"http://{name}.test/", text) for name, text in html.items())
    assert_same_rows(
        filter_urls(pages_df, rules)
        .select("host", "verdict", "trust", "distrust")
        .collect(),
        [
            ("good.test", "allow", 1.0, 0.85**2),
            ("vouched.test", "allow", 0.85, 0.85),
            ("farm.test", "block", 0.0, 0.85),
            ("feeder.test", "block", 0.0, 0.85**2),
            ("spam.test", "block", 0.0, 1.0),
            ("victim.test", "allow", 0.0, 0.0),
        ],
    )


def test_scores_match_exact_pagerank_on_graph_with_cycles_and_hub(spark):
    rng, num_hosts, damping = Random(1), 30, 0.4
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(60)
    } | {(i, 0) for i in range(1, 20)}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    seeds = [(1, 1.0, 0.0), (2, 0.5, 0.0), (0, 0.0, 1.0)]
    scores_df = rank_hosts(
        spark.createDataFrame(list(edges), "source int, target int"),
        spark.createDataFrame(seeds, "host int, trust double, distrust double"),
        damping=damping,
        tolerance=1e-3,
        lane_arcs=4,
    )
    scores, seed_scores = np.zeros((2, num_hosts, 2))
    for matrix, rows in ((scores, scores_df.collect()), (seed_scores, seeds)):
        for host, *values in rows:
            matrix[host] = values
    for score_idx, weights in enumerate((adjacency, adjacency.T)):
        transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seed_scores[:, score_idx]
        )
        assert scores[:, score_idx] == pytest.approx(expected, abs=1e-3)


def test_iterations_avoid_shuffling_edges_and_clean_up_intermediate_tables(
    spark, monkeypatch
):
    original_spread = url_filter._spread
    score_files = []

    def spy_on_spread(scores, link_edges, hubs):
        assert link_edges.count() == 20_000 and not any(
            exists(spark, file) for file in score_files
        )
        with task_totals(spark) as totals:
            original_spread(scores, link_edges, hubs).collect()
        assert totals["shuffled"] < 2000
        score_files.append(scores.inputFiles()[0])
        return original_spread(scores, link_edges, hubs)

    monkeypatch.setattr(url_filter, "_spread", spy_on_spread)
    edges_df = spark.range(10_000).selectExpr(
        "id % 100 AS source", "id div 100 AS target"
    )
    rank_hosts(
        edges_df,
        spark.range(1).selectExpr("id AS host", "1 AS trust", "0 AS distrust"),
        damping=0.1,
    )
    assert len(score_files) == 3


@pytest.mark.parametrize("unrelated", [0, 3000])
def test_unrelated_seed_hosts_do_not_affect_verdicts(pages, unrelated):
    chain = ["spam.net", *(f"hop{hop}.test" for hop in range(1, 7))]
    rows = [
        (f"http://{host}/", f'<a href="http://{target}/">')
        for target, host in pairwise(chain)
    ]
    rows += [(f"http://seed{i}.net/", "") for i in range(unrelated)]
    unmatched_df = filter_urls(pages(rows), URL_RULES).where("rule IS NULL")
    assert_same_rows(
        unmatched_df.select("host", "verdict", "distrust").collect(),
        [
            (chain[hop], "block" if hop <= 5 else "allow", 0.85**hop)
            for hop in range(1, 7)
        ],
    )


def test_small_distrust_contributions_accumulate_on_one_host(pages):
    relay_urls = [f"http://relay{i}.test/" for i in range(2000)]
    rows = [(url, '<a href="http://spam.net/">') for url in relay_urls]
    rows.append(
        ("http://hub.test/", "".join(f'<a href="{url}">' for url in relay_urls))
    )
    blocked_df = filter_urls(pages(rows), URL_RULES).where("verdict = 'block'")
    assert_same_rows(
        blocked_df.select("host", "distrust").collect(), [("hub.test", 0.85**2)]
    )


def test_block_rule_takes_precedence_on_tie(pages):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "a.test")]
    assert (
        filter_urls(pages([("http://a.test/", "")]), rules).first().verdict == "block"
    )
