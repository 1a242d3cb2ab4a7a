"""Test the learned vector index against brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from fleetlens.llm.graph_partition import (
    _bisect_recursively,
    balanced_partition,
    build_knn_graph,
)
from fleetlens.llm.nearest_neighbours import (
    BruteForceBlock,
    IndexSettings,
    VectorIndex,
    build_index,
    search,
)
from fleetlens.llm.queries import nearest_embeddings, read_table
from fleetlens.llm.router import Router
from tests.compare import assert_same_rows


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], k: int = 10
) -> list[tuple]:
    def distance(left, right) -> float:
        return math.dist(
            *(
                [*vector, *[0] * (max(len(left), len(right)) - len(vector))]
                for vector in (left, right)
            )
        )

    results = []
    for query_id, query in queries:
        nearest = sorted(
            {
                (distance(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            }
        )
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(count: int, clusters: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(clusters, 16))[
        rng.integers(clusters, size=count)
    ] + rng.normal(0, 0.3, (count, 16))


def route_queries(index: VectorIndex, query_filter: str):
    return index.tree.route(index.entries.where(query_filter), index.most_doubt)


@pytest.fixture
def vectors(spark):
    return lambda rows: spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    )


def test_partition_is_balanced_and_cuts_fewer_edges_than_initial_bisection():
    points = generate_clustered_vectors(2000, 40)
    graph = build_knn_graph(points, 10)
    assert set(graph[7]) == set(
        np.argsort(np.linalg.norm(points - points[7], axis=1))[1:11]
    )
    labels = balanced_partition(points, graph, 16, 0.1)
    initial_labels = _bisect_recursively(points, 16)
    assert 112 <= np.bincount(labels).min() and np.bincount(labels).max() <= 138
    assert (labels[graph] != labels[:, None]).mean() < 0.8 * (
        initial_labels[graph] != initial_labels[:, None]
    ).mean()


def test_routes_unseen_points_to_partition_of_nearest_sample_point():
    sample, unseen = np.split(generate_clustered_vectors(2300, 40), [2000])
    router = Router.fit(sample, 16, 10, 0.1)
    nearest = np.linalg.norm(unseen[:, None] - sample, axis=2).argmin(axis=1)
    top_two = router.doubts(unseen).argsort(axis=1)[:, :2]
    sample_partitions = router.doubts(sample).argmin(axis=1)
    assert (top_two == sample_partitions[nearest, None]).any(axis=1).mean() > 0.95


def test_block_resolves_distances_below_matrix_product_precision():
    rng = np.random.default_rng(1)
    points = np.vstack([1e6 + rng.normal(0, 1e-5, (30, 4)), rng.normal(size=(70, 4))])
    ((_, entries, _),) = BruteForceBlock(np.arange(100), points, 5).nearest(
        np.array([0]), points[:1]
    )
    assert (
        entries.tolist()
        == np.argsort(np.linalg.norm(points - points[0], axis=1))[1:6].tolist()
    )


def test_few_probes_reach_estimated_recall_on_clustered_vectors(vectors):
    rows = list(enumerate(generate_clustered_vectors(3000, 60).tolist()))
    index = build_index(
        vectors(rows), IndexSettings(partitions=32, sample_size=1000, trial_queries=100)
    )
    results = search(index, vectors(rows[::20])).collect()
    assert (
        index.entries.count() == len(rows)
        and route_queries(index, "id % 20 = 0").count() <= 6 * 150
    )
    assert index.recall >= 0.97
    assert (
        len(results) == 1500
        and recall(results, brute_force_neighbours(rows, rows[::20])) > 0.93
    )


def test_splits_oversized_partitions_except_for_duplicate_vectors(vectors):
    points = generate_clustered_vectors(4000, 100).tolist()
    rows = list(enumerate(points + points[:1] * 2000))
    index = build_index(
        vectors(rows), IndexSettings(partitions=6, partition_rows=300, sample_size=900)
    )
    sizes_df = index.entries.groupBy("partition").count()
    *others, largest = sorted(row["count"] for row in sizes_df.collect())
    assert (
        len(others) > 24
        and max(others) <= 300
        and 2000 < largest < 2300
        and sum(others) + largest == len(rows)
    )

    assert (
        recall(
            search(index, vectors(rows[::50])).collect(),
            brute_force_neighbours(rows, rows[::50]),
        )
        > 0.93
    )
    assert route_queries(index, "id % 50 = 0").count() < 120 * len(others) / 5


def test_finds_neighbours_of_sample_embeddings_with_exact_distances(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = nearest_embeddings(spark, sample_dir, query_step=20).collect()
    expected = brute_force_neighbours(rows, rows[::20])
    assert (
        sorted(row[:2] for row in actual) == [row[:2] for row in expected]
        and recall(actual, expected) >= 0.9
    )
    vectors_by_id = dict(rows)
    assert all(
        math.isclose(
            row.score, math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id])
        )
        for row in actual
    )


def test_blocked_search_is_exact_on_data_skewed_by_duplicate_vectors(vectors):
    points = generate_clustered_vectors(300, 10).tolist()
    rows = [(vec_id, points[0 if vec_id % 3 == 0 else vec_id]) for vec_id in range(300)]
    index = build_index(vectors(rows), IndexSettings(partitions=8))
    results_df = search(
        replace(index, most_doubt=math.inf), vectors(rows[::5]), block_values=16 * 20
    )
    assert_same_rows(results_df.collect(), brute_force_neighbours(rows, rows[::5]))


def test_returns_all_neighbours_when_probed_partitions_have_too_few_entries(vectors):
    rows = list(enumerate(generate_clustered_vectors(64, 4).tolist()))
    index = replace(build_index(vectors(rows)), most_doubt=0, neighbours=40)
    assert_same_rows(
        search(index, vectors(rows[:3])).collect(),
        brute_force_neighbours(rows, rows[:3], 40),
    )


def test_handles_invalid_duplicate_tied_and_variable_length_vectors(vectors):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (3, [-3.0]),
        (4, [1.0] + [0.0] * 4000 + [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    df = vectors(
        [
            *valid_rows,
            *valid_rows[:2],
            (None, [1.0, 0.1]),
            *enumerate(invalid_vectors, 10),
        ]
    )
    df = df.selectExpr(
        "*",
        *[
            f"'extra' AS {name}"
            for name in ("id", "vector", "partition", "score", "rank")
        ],
    )
    assert_same_rows(
        search(build_index(df), df).collect(),
        brute_force_neighbours(valid_rows, valid_rows),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_results_when_index_has_no_other_vectors(vectors, rows):
    assert search(build_index(vectors(rows)), vectors([(0, [1.0])])).collect() == []
