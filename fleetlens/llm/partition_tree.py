"""Hierarchical learned partitioning in which the number of partitions scales with the data.

A root classifier partitions the whole vector space. Each oversized partition is split recursively by its own
classifier, which a task trains on a bounded sample of that partition. Only the root classifier is sent to every
task. The others are stored in tables and joined with the rows they route.

A vector's routing cost for a partition (the ``doubt`` column) is the log-probability gap between the chosen branch
and the classifier's top prediction, summed over all levels. The cost never decreases with depth, so a search can
prune a branch early. A partition id encodes the branch taken at each level in one byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.cells import block_nested_loop_join
from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.llm.router import Router, to_padded_matrix
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import (
    OwnedPath,
    list_child_names,
    literal_glob,
    materialize,
    read_bytes,
    release,
)

_LEVEL_BITS = 8
_MAX_LEVELS = 7
# Minimum number of sample points needed to estimate the shape of a partition.
_POINTS_PER_PARTITION = 16


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the partition tree. Each classifier is trained only on its sample."""

    # Maximum partitions per classifier, and the row count above which a partition is split again.
    partitions: int = 128
    partition_rows: int = 2**15
    # Training sample size per classifier, and the number of neighbours per vector in the k-NN graph.
    sample_size: int = 16_384
    graph_degree: int = 10
    imbalance: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < self.partitions < 2**_LEVEL_BITS:
            raise ValueError(
                f"A classifier can make 1 to {2**_LEVEL_BITS - 1} partitions, not {self.partitions}."
            )

    def learn(self, vectors: pa.Array, num_partitions: int) -> Router:
        """Train a classifier for up to ``num_partitions`` partitions, limited by the number of distinct vectors."""
        sample = (
            np.unique(to_padded_matrix(vectors), axis=0)
            if len(vectors)
            else np.ones((1, 1))
        )
        num_partitions = max(
            1, min(num_partitions, len(sample) // _POINTS_PER_PARTITION)
        )
        return Router.fit(sample, num_partitions, self.graph_degree, self.imbalance)


@dataclass(frozen=True)
class PartitionTree:
    """The root classifier, plus one table per lower level that maps each split partition to its ``router``."""

    root: Router
    levels: tuple[DataFrame, ...]
    lane_rows: int

    @classmethod
    def grow(
        cls, vectors: DataFrame, sample: pa.Array, settings: TreeSettings
    ) -> tuple[Self, DataFrame]:
        """Train a tree on ``vectors`` (``id``, ``vector``) and materialize each with its most probable partition.

        Identical vectors cannot be separated, so their partition may exceed the size limit.
        """
        root = settings.learn(sample, settings.partitions)
        levels = []
        entries = _route_from_root(root, vectors, 0)
        for level in range(1, _MAX_LEVELS):
            deepest_entries = entries.where(
                F.col("partition") >= 1 << _LEVEL_BITS * (level - 1)
            )
            oversized = (
                deepest_entries.groupBy("partition")
                .count()
                .where(F.col("count") > settings.partition_rows)
            )
            if oversized.isEmpty():
                break
            levels.append(materialize(_train_routers(oversized, entries, settings)))
            entries = _route_next_level(
                entries, levels[-1], level, 0, settings.partition_rows
            )
        return cls(root, tuple(levels), settings.partition_rows), entries

    @classmethod
    def load(cls, spark: SparkSession, path: str, lane_rows: int) -> Self:
        """Load a tree written by :meth:`save`."""
        level_paths = [
            f"{path}/levels/{name}"
            for name in list_child_names(spark, f"{path}/levels")
        ]
        root = Router.from_bytes(read_bytes(spark, f"{path}/root.npz"))
        return cls(
            root,
            tuple(
                spark.read.parquet(literal_glob(level_path))
                for level_path in level_paths
            ),
            lane_rows,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifiers to a new directory."""
        for level, routers in enumerate(self.levels, 1):
            routers.write.parquet(f"{path}/levels/{level}")
        OwnedPath(spark, f"{path}/root.npz").write_whole(self.root.to_bytes())

    def route(self, vectors: DataFrame, max_cost: float = 0) -> DataFrame:
        """Materialize one row per vector and ``partition`` whose routing cost (``doubt``) is at most ``max_cost``.

        A vector with a target partition in ``goal`` is routed only to that partition instead.
        """
        routed = _route_from_root(self.root, vectors, max_cost)
        for level, routers in enumerate(self.levels, 1):
            routed = _route_next_level(routed, routers, level, max_cost, self.lane_rows)
        return routed


def _train_routers(
    partition_sizes: DataFrame, entries: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Train classifiers that split the given partitions into children of about a quarter of the row limit."""

    def train_router(group: pa.Table) -> pa.Table:
        sample = group.sort_by("lot").slice(0, settings.sample_size)
        router = settings.learn(
            sample["vector"].combine_chunks(), group["parts"][0].as_py()
        )
        result = pa.table(
            {"partition": group["partition"][:1], "router": [router.to_bytes()]}
        )
        return result.slice(0, int(router.parts > 1))

    num_children = F.least(
        F.ceil(4 * F.col("count") / settings.partition_rows), F.lit(settings.partitions)
    )
    sample_fraction = (
        F.col("parts") * (settings.sample_size / settings.partitions) / F.col("count")
    )
    # Identical vectors hash to the same sampling key, so they are deduplicated before the shuffle.
    sample_key = F.xxhash64("partition", "vector") / 2.0**64 + 0.5
    members = lookup_join(
        entries, partition_sizes.withColumn("parts", num_children), ["partition"]
    ).withColumn("lot", sample_key)
    sampled = members.where(F.col("lot") <= sample_fraction).groupBy(
        "partition", "parts", "lot"
    )
    deduplicated = sampled.agg(F.first("vector").alias("vector"))
    return deduplicated.groupBy("partition").applyInArrow(
        train_router, "partition long, router binary"
    )


def _route_from_root(root: Router, vectors: DataFrame, max_cost: float) -> DataFrame:
    target_expr = "goal" if "goal" in vectors.columns else "0L AS goal"
    df = vectors.selectExpr(
        "id", "vector", target_expr, "0L AS partition", "0D AS doubt"
    )
    return materialize(
        map_chunks(
            df, lambda chunk: _route_chunk(root, chunk, 0, max_cost), _fields(df)
        )
    )


def _route_next_level(
    df: DataFrame, routers: DataFrame, level: int, max_cost: float, lane_rows: int
) -> DataFrame:
    """Route the rows of split partitions to their children, materialize the result and release ``df``."""

    def route_partition(
        block: pa.RecordBatch, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        router = Router.from_bytes(block["router"][0].as_py())
        return (_route_chunk(router, chunk, level, max_cost) for chunk in chunks)

    keyed_routers = routers.withColumn("id", F.col("partition"))
    routed = block_nested_loop_join(
        keyed_routers,
        df,
        route_partition,
        _fields(df),
        block_rows=1,
        lane_rows=lane_rows,
    )
    result = materialize(
        lookup_join(df, routers.select("partition"), ["partition"], "left_anti").union(
            routed
        )
    )
    release(df)
    return result


def _route_chunk(
    router: Router, chunk: pa.RecordBatch, level: int, max_cost: float
) -> Columns:
    target, partition, parent_cost = (
        chunk[name].to_numpy()[:, None] for name in ("goal", "partition", "doubt")
    )
    costs = parent_cost + router.doubts(to_padded_matrix(chunk["vector"]))
    child_ids = partition | np.arange(1, router.parts + 1) << _LEVEL_BITS * level
    on_target_path = child_ids == target % (1 << _LEVEL_BITS * (level + 1))
    row, child = np.nonzero(np.where(target > 0, on_target_path, costs <= max_cost))
    return [
        *chunk.select(["id", "vector", "goal"]).take(row).columns,
        child_ids[row, child],
        costs[row, child],
    ]


def _fields(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
