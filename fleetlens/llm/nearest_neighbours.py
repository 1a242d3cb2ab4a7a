"""Approximate nearest-neighbour search by Euclidean distance, using learned partitions.

The neighbour graph of a bounded sample is split into balanced partitions, and a classifier is trained to predict them;
see ``partition_tree``. Each vector is then stored in its most probable partition. A query probes several of its most
probable partitions and ranks their members by exact distance. Less confident predictions probe more partitions.

Probing is calibrated empirically. A sample of the stored vectors is searched by brute force against the whole index,
and the routing cost (``doubt``) threshold is set just high enough to reach the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import cumulative_count
from fleetlens.llm.cells import block_nested_loop_join
from fleetlens.llm.chunks import Columns, map_partitions
from fleetlens.llm.partition_tree import PartitionTree, TreeSettings
from fleetlens.llm.router import to_padded_matrix, pad_or_truncate
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.storage import materialize, release

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_DISTANCE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class IndexSettings(TreeSettings):
    """Index training and recall settings. Only bounded-size samples are ever collected in one place."""

    # A search must find ``target_recall`` of the true top ``neighbours``, measured on ``trial_queries`` vectors.
    neighbours: int = 10
    target_recall: float = 0.97
    trial_queries: int = 512


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``entries`` (``id``, ``vector``, ``partition``) and the classifier tree that partitioned them."""

    entries: DataFrame
    tree: PartitionTree
    mean_partition_rows: float
    neighbours: int
    # Maximum routing cost of a probed partition, and the resulting recall measured against brute force.
    most_doubt: float
    recall: float


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every row of ``vectors`` by its ``vec_id`` and ``embedding``. Other columns are ignored.

    A row is skipped if its id is null, or if its vector is null, empty or zero or has a null or non-finite
    component. Vectors may differ in length; missing components are treated as zero. Empty input gives an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_rows = valid_vectors.count()
    tree, partitioned_vectors = learn_partitions(valid_vectors, n_rows, settings)
    return calibrate(partitioned_vectors, n_rows, tree, settings)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its lexicographically smallest valid ``vector``."""
    return (
        _filter_valid_vectors(vectors)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def learn_partitions(
    valid_vectors: DataFrame, n_rows: int, settings: TreeSettings
) -> tuple[PartitionTree, DataFrame]:
    """Train a partition tree and return it with a scratch table of the ``n_rows`` vectors and their ``partition``."""
    return PartitionTree.grow(
        valid_vectors,
        _sample_by_id_hash(valid_vectors, n_rows, settings.sample_size, seed=1)[
            "vector"
        ],
        settings,
    )


def calibrate(
    partitioned_vectors: DataFrame,
    n_rows: int,
    tree: PartitionTree,
    settings: IndexSettings,
) -> VectorIndex:
    """Build an index over ``n_rows`` partitioned vectors, with the probing threshold tuned to the target recall."""
    entries = partitioned_vectors.select("id", "vector", "partition")
    count = settings.neighbours
    costs = _compute_neighbour_routing_costs(
        _sample_by_id_hash(entries, n_rows, settings.trial_queries, seed=2),
        entries,
        tree,
        count,
    )
    max_cost = float(np.quantile(costs, settings.target_recall, method="higher"))
    mean_rows = n_rows / max(entries.select("partition").distinct().count(), 1)
    return VectorIndex(
        entries, tree, mean_rows, count, max_cost, float(np.mean(costs <= max_cost))
    )


def search(
    index: VectorIndex, queries: DataFrame, *, block_values: int = 2**22
) -> DataFrame:
    """Return each query's approximate nearest neighbours: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision, and ties go to the smaller ``vec_id``. A query never matches
    its own id, and gets fewer than ``index.neighbours`` rows only if the whole index has no more. ``queries`` are
    validated like the indexed vectors and deduplicated by id, keeping the smallest vector. Entries with the same id
    and vector count once. A task holds at most about ``block_values`` components, regardless of partition size.
    """
    count = index.neighbours
    lane_rows = max(1, block_values // len(index.tree.root.centre))
    block_rows = min(lane_rows, int(2 * index.mean_partition_rows) + 1)

    def search_block(
        entries: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        block = BruteForceBlock(
            entries["id"].to_numpy(), to_padded_matrix(entries["vector"]), count
        )
        for batch in query_batches:
            for query_idx, entry_idx, distances in block.nearest(
                batch["id"].to_numpy(), to_padded_matrix(batch["vector"])
            ):
                yield [
                    batch["id"].take(query_idx),
                    entries["id"].take(entry_idx),
                    distances,
                ]

    def find_neighbours(query_df: DataFrame, max_cost: float) -> DataFrame:
        routed = index.tree.route(query_df, max_cost)
        probes = routed.select(index.entries.columns)
        candidates = block_nested_loop_join(
            index.entries,
            probes,
            search_block,
            _NEIGHBOURS_SCHEMA,
            block_rows=block_rows,
            lane_rows=lane_rows,
        )
        top_k = materialize(
            top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], count)
        )
        release(routed)
        return top_k

    unique_queries = deduplicate_vectors(queries)
    results = find_neighbours(unique_queries, index.most_doubt)
    # Retry against all partitions for the few queries that found too few neighbours.
    complete_ids = results.where(F.col("rank_no") == count).select("query_id")
    incomplete_queries = unique_queries.join(complete_ids.toDF("id"), "id", "left_anti")
    if not incomplete_queries.isEmpty():
        results = results.join(complete_ids, "query_id", "left_semi").unionByName(
            find_neighbours(incomplete_queries, math.inf)
        )
    return results.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


class BruteForceBlock:
    """A block of entries that is searched exhaustively for the ``count`` nearest neighbours."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> None:
        # Among identical vectors only the ``count`` smallest ids can rank. Keep one extra in case one is the query.
        _, vector_codes = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        _, unique_rows = np.unique(
            np.column_stack([vector_codes, ids]), axis=0, return_index=True
        )
        self._rows = unique_rows[cumulative_count(vector_codes[unique_rows]) <= count]
        self._ids, self._vectors, self._count = (
            ids[self._rows],
            vectors[self._rows],
            count,
        )
        # Centre on one of the block's vectors to reduce floating-point cancellation between nearby vectors.
        self._origin = self._vectors[len(self._rows) // 2]
        self._centred = self._vectors - self._origin
        self._norms = _squared_norms(self._centred)

    def nearest(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, the indices of their nearest entries, and the distances."""
        width = self._vectors.shape[1]
        batch_size = _DISTANCE_BATCH_SIZE // len(self._rows) + 1
        tail_norms = _squared_norms(vectors[:, width:])
        vectors = pad_or_truncate(vectors, width)
        for start in range(0, len(ids), batch_size):
            query_idx, entry_idx = self._shortlist(
                ids[start : start + batch_size], vectors[start : start + batch_size]
            )
            query_idx += start
            distances = np.sqrt(
                _squared_norms(vectors[query_idx] - self._vectors[entry_idx])
                + tail_norms[query_idx]
            )
            top_k = _top_k_indices(
                query_idx, self._ids[entry_idx], distances, self._count
            )
            yield query_idx[top_k], self._rows[entry_idx[top_k]], distances[top_k]

    def _shortlist(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidate (query, entry) pairs with a single matrix product, allowing for its rounding error."""
        centred = vectors - self._origin
        is_self_match = ids[:, None] == self._ids
        norms = _squared_norms(centred)[:, None] + self._norms
        approx_sq_dist = np.where(
            is_self_match, np.inf, norms - 2 * (centred @ self._centred.T)
        )
        error = 1e-11 * norms
        kth = min(self._count, len(self._rows)) - 1
        cutoff = np.partition(approx_sq_dist + error, kth, axis=1)[:, kth, None]
        return np.nonzero(~(approx_sq_dist - error > cutoff) & ~is_self_match)


def _top_k_indices(
    queries: np.ndarray, ids: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` nearest candidates for each query."""
    order = np.lexsort((ids, distances))
    return order[cumulative_count(queries[order]) < count]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Preserve single precision, since it halves storage and converts to double losslessly.
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    # Spark orders NaN above infinity, and array_contains returns null if it finds no match in an array with a null.
    return df.where(
        """id IS NOT NULL AND array_max(vector) < float('inf')
        AND NOT array_contains(vector, float('-inf')) AND (array_max(vector) > 0 OR array_min(vector) < 0)"""
    )


def _sample_by_id_hash(
    df: DataFrame, n_rows: int, sample_size: int, seed: int
) -> dict[str, pa.Array]:
    """Sample at most ``sample_size`` rows by id hash, so the result is independent of row order and partitioning."""
    id_hash = F.xxhash64(F.lit(seed), "id")
    # Filter out most rows first so that each task does not send a full sample of its own.
    fraction = min(1.0, (2 * sample_size + 100) / max(n_rows, 1))
    sample = (
        df.where(id_hash <= int(2**64 * fraction) - 2**63 - 1)
        .orderBy(id_hash, "vector")
        .limit(sample_size)
        .toArrow()
    )
    return {name: sample[name].combine_chunks() for name in ("id", "vector")}


def _compute_neighbour_routing_costs(
    sample_queries: dict[str, pa.Array],
    entries: DataFrame,
    tree: PartitionTree,
    count: int,
) -> np.ndarray:
    """Find each sample query's exact neighbours and return the cost of routing it to each neighbour's partition."""
    ids = sample_queries["id"].to_numpy()
    vectors = to_padded_matrix(sample_queries["vector"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k = [np.empty(0, np.int64)] * 4
        for batch in batches:
            entry_ids = batch["id"].to_numpy()
            partitions = batch["partition"].to_numpy()
            for query_idx, entry_idx, distances in BruteForceBlock(
                entry_ids, to_padded_matrix(batch["vector"]), count
            ).nearest(ids, vectors):
                merged = list(
                    map(
                        np.concatenate,
                        zip(
                            top_k,
                            [
                                query_idx,
                                entry_ids[entry_idx],
                                distances,
                                partitions[entry_idx],
                            ],
                        ),
                    )
                )
                top_k_idx = _top_k_indices(*merged[:3], count)
                top_k = [column[top_k_idx] for column in merged]
        yield top_k

    candidates = map_partitions(
        entries, scan_partition, f"{_NEIGHBOURS_SCHEMA}, goal long"
    )
    ground_truth = top_n_per_group(
        candidates, ["query_id"], ["score", "vec_id"], count
    ).toArrow()
    if not ground_truth.num_rows:
        return np.array([math.inf])
    targets = {
        "id": ground_truth["query_id"],
        "vector": sample_queries["vector"].take(ground_truth["query_id"]),
        "goal": ground_truth["goal"],
    }
    routed = tree.route(entries.sparkSession.createDataFrame(pa.table(targets)))
    return routed.select("doubt").toArrow()["doubt"].to_numpy()
