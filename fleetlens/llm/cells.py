"""Block nested loop join of two tables within each index partition, with bounded memory per task.

Each partition is split into *blocks* on the build side and *lanes* on the stream side. A *cell* is one block-lane
pair. A task buffers one block at a time and streams the lane against it, so large partitions cannot overload a task.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.chunks import Columns, map_partitions
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize

BlockJoinFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[Columns]
]


def block_nested_loop_join(
    build_df: DataFrame,
    stream_df: DataFrame,
    join_func: BlockJoinFunction,
    schema: str,
    *,
    block_rows: int,
    lane_rows: int,
) -> DataFrame:
    """Apply ``join_func`` to each block of ``build_df`` paired with the chunks of each lane of ``stream_df``.

    Both inputs need a ``partition`` column and an ``id`` column, which is hashed to assign rows to blocks or lanes.
    Partitions missing from either side produce no cells.
    """
    counts = [
        df.groupBy("partition").agg(F.count("*").alias(n))
        for n, df in (("held", build_df), ("passing", stream_df))
    ]
    split_exprs = [
        f"(held - 1) div {block_rows} + 1 AS blocks",
        f"(passing - 1) div {lane_rows} + 1 AS lanes",
    ]
    grid_df = materialize(
        counts[0].join(counts[1], "partition").selectExpr("*", *split_exprs)
    )

    def assign_cells(
        df: DataFrame, hash_dim: str, replica_dim: str, is_stream: bool
    ) -> DataFrame:
        cell_exprs = [
            f"pmod(xxhash64(id), {hash_dim}s) AS {hash_dim}",
            f"explode(sequence(0L, {replica_dim}s - 1)) AS {replica_dim}",
        ]
        replicated_df = lookup_join(df, grid_df, ["partition"]).selectExpr(
            *df.columns, *cell_exprs
        )
        return replicated_df.selectExpr(
            *df.columns,
            "xxhash64(partition, block, lane) AS cell",
            f"{is_stream} AS passes",
        )

    def join_cells(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_cell = None
        for (cell, is_stream), runs in groupby(_runs(chunks), itemgetter(0)):
            if not is_stream:
                buffered_cell = cell
                block = pa.concat_batches([batch for _, batch in runs])
            elif cell == buffered_cell:
                yield from join_func(block, map(itemgetter(1), runs))

    num_shuffled_rows = (
        grid_df.selectExpr("sum(held * lanes + passing * blocks)").first()[0] or 0
    )
    num_tasks = max(
        num_shuffled_rows // (2 * lane_rows),
        int(build_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    blocks_df = assign_cells(build_df, "block", "lane", is_stream=False)
    lanes_df = assign_cells(stream_df, "lane", "block", is_stream=True)
    combined_df = blocks_df.unionByName(lanes_df, allowMissingColumns=True).repartition(
        num_tasks, "cell"
    )
    return map_partitions(
        combined_df.sortWithinPartitions("cell", "passes"), join_cells, schema
    )


def _runs(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted chunks into runs of rows with the same cell and join side."""
    for chunk in chunks:
        keys = np.column_stack(
            [chunk["cell"].to_numpy(), chunk["passes"].to_numpy(zero_copy_only=False)]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            yield keys[start].tolist(), chunk.slice(start, end - start)
