"""Row numbers and running totals for groups, or whole tables, that are too large for one task.

Rows are range-partitioned and sorted, which spreads a large group across tasks, then numbered within each
partition. Adding the sizes of the preceding partitions gives the final row number. The sorted rows are
materialized once, which guarantees that the sizes and row numbers refer to the same partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number over the whole table as ``output_col``. ``order`` must have no ties."""
    sorted_df = _materialize_sorted_partitions(df, order)
    # Collects only one row per sorted partition.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    rows_before = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        pid: preceding + 1 - first_id
        for (pid, first_id, _), preceding in zip(partition_stats, rows_before)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(pid, 0)}L" for pid in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"_place + array({offsets_sql})[_slice]")
    ).drop("_slice", "_place")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, and ``group_size``. ``order`` must have no ties."""
    sorted_df = _materialize_sorted_partitions(df, [*keys, *order])
    stats = sorted_df.groupBy(*keys, "_slice").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = stats.select(
        *keys,
        "_slice",
        (F.sum("_size").over(running_window) + F.expr("1 - _size - _first")).alias(
            "_shift"
        ),
        F.sum("_size").over(full_window).alias("group_size"),
    )
    joined = lookup_join(sorted_df, offsets, ["_slice", *keys], nulls_match=True)
    return joined.withColumn(output_col, F.expr("_place + _shift")).drop(
        "_slice", "_place", "_shift"
    )


def with_exclusive_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **sum_cols: str
) -> DataFrame:
    """For each ``name=column``, add ``name``: the sum over the group's preceding rows. ``order`` must have no ties."""
    sorted_df = _materialize_sorted_partitions(df, [*keys, *order])
    subtotals = sorted_df.groupBy(*keys, "_slice").agg(
        *[F.sum(col).alias(name) for name, col in sum_cols.items()]
    )
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    partition_window = Window.partitionBy("_slice", *keys).orderBy("_place")
    offsets = subtotals.withColumns(
        {name: F.sum(name).over(running_window) - F.col(name) for name in sum_cols}
    )
    totals = {
        name: F.col(name) + F.sum(col).over(partition_window) - F.col(col)
        for name, col in sum_cols.items()
    }
    return (
        lookup_join(sorted_df, offsets, ["_slice", *keys], nulls_match=True)
        .withColumns(totals)
        .drop("_slice", "_place")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank_no``. ``order`` must have no ties."""
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_group_row_number(df, keys, order, "rank_no").drop("group_size")
    return ranked.where(F.col("rank_no") <= limit).withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )


def _materialize_sorted_partitions(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Materialize the sorted rows with a partition ID (``_slice``) and a row ID consecutive within it (``_place``)."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))
