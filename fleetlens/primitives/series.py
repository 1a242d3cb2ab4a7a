"""Window functions over series of any length.

A standard window sorts each series in a single task. These functions split each series, identified by
``keys``, into blocks that are processed in parallel, and exchange only the data needed at block
boundaries. The results match those of a standard window.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import epoch_micros, timedelta_to_micros

# Small enough that Spark buffers a block's rows in a plain array rather than a spillable sorter.
BLOCK_SIZE = 4000


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    *,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``prev_<column>``, the previous non-null value in the series, with unbounded lookback.

    ``order_col`` must be an integer column, unique within a series. The result is only valid on rows where
    the column itself is not null; wrap a column in a struct to treat its nulls as values.

    Most rows are resolved within their block. A second window over only the first and last values of each
    block resolves the rest. Both reuse the same shuffle.
    """
    series_window = Window.partitionBy(*keys).orderBy(order_col)
    lags = {f"prev_{name}": F.expr(f"lag({name}) IGNORE NULLS") for name in columns}
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    leads = {f"_next_{name}": F.expr(f"lead({name}) IGNORE NULLS") for name in columns}
    blocks = (
        df.withColumn("_block", F.expr(f"{order_col} div {block_size}"))
        .withColumns(
            {name: expr.over(block_window) for name, expr in (lags | leads).items()}
        )
        .withColumns(
            {
                "_opens": F.expr(
                    " OR ".join(
                        f"{c} IS NOT NULL AND prev_{c} IS NULL" for c in columns
                    )
                ),
                "_closes": F.expr(
                    " OR ".join(
                        f"{c} IS NOT NULL AND _next_{c} IS NULL" for c in columns
                    )
                ),
            }
        )
    )
    boundaries = blocks.where("_opens OR _closes").withColumns(
        {
            name: F.coalesce(name, expr.over(series_window))
            for name, expr in lags.items()
        }
    )
    return (
        blocks.where("NOT _opens")
        .union(boundaries.where("_opens"))
        .drop("_block", "_opens", "_closes", *leads)
    )


def deduplicate_with_previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, *, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Deduplicate rows and add ``previous``, the preceding row in the series as a struct without the key columns.

    ``order_col`` must be an integer column, unique within a series except for duplicate rows. Each block is collected
    into one sorted set. Duplicates are dropped map-side and the series key is shuffled once per block, so this needs
    one small shuffle where ``distinct`` plus a window need two large ones. Only the first and last row of each
    block go through a second shuffle, which finds the predecessor of each block's first row.
    """
    row_struct = F.struct(
        order_col, *[name for name in df.columns if name not in (*keys, order_col)]
    )
    block_id = F.expr(f"{order_col} div {block_size} AS _block")
    blocks = df.groupBy(*keys, block_id).agg(F.collect_set(row_struct).alias("_rows"))
    pairs_sql = "inline(arrays_zip(slice(_rows, 2, size(_rows)), slice(_rows, 1, size(_rows) - 1))) AS (_row, previous)"
    block_pairs = blocks.withColumn("_rows", F.sort_array("_rows")).selectExpr(
        *keys, pairs_sql
    )
    prev_block_last = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
    boundaries = blocks.selectExpr(
        *keys, "_block", "array_min(_rows) AS _row", "array_max(_rows) AS _last"
    )
    return block_pairs.union(boundaries.select(*keys, "_row", prev_block_last)).select(
        *keys, "_row.*", "previous"
    )


def merge_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *,
    block_size: int = BLOCK_SIZE,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge overlapping or adjacent integer ranges within each series. Bounds are inclusive.

    ``agg_funcs`` maps additional columns to their aggregate, ``min`` or ``max``. Ranges are first merged within the
    block where they start, so the pass over the whole series processes about one row per block and one per gap.
    """
    aggs = [
        agg_func(name).alias(name)
        for name, agg_func in {end: F.max, **agg_funcs}.items()
    ]

    def merge_within(df: DataFrame, *group_cols: str) -> DataFrame:
        running_window = Window.partitionBy(*group_cols).orderBy(start)
        prev_max_end = F.max(end).over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = df.withColumn(
            "_opens", F.coalesce(F.col(start) - 1 > prev_max_end, F.lit(True))
        )
        islands = flagged.withColumn(
            "_chain", F.count_if("_opens").over(running_window)
        )
        return (
            islands.groupBy(*group_cols, "_chain")
            .agg(F.min(start).alias(start), *aggs)
            .drop("_chain", "_block")
        )

    deduplicated = (
        ranges.groupBy(*keys, start)
        .agg(*aggs)
        .withColumn("_block", F.expr(f"{start} div {block_size}"))
    )
    return merge_within(merge_within(deduplicated, *keys, "_block"), *keys)


def join_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    *,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep rows with a predecessor at ``order_col - 1`` in their series, and add its values as ``prev_<column>``.

    ``order_col`` must be an integer column, unique within a series. The last row of a block is replicated to the
    next block, where the replica has no predecessor and is filtered out.
    """
    block = f"{order_col} div {block_size}"
    next_row_block = f"({order_col} + 1) div {block_size}"
    block_ids = F.expr(
        f"explode(IF({block} = {next_row_block}, array({block}), array({block}, {next_row_block})))"
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        df.withColumn("_block", block_ids)
        .withColumns(
            {
                f"prev_{name}": F.lag(name).over(block_window)
                for name in (order_col, *columns)
            }
        )
        .where(f"prev_{order_col} + 1 = {order_col}")
        .drop("_block", f"prev_{order_col}")
    )


def with_moving_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    half_width: timedelta,
) -> DataFrame:
    """Add ``neighbour_count`` and ``mean_<value_col>`` over the rows within ``half_width`` of each row, inclusive.

    A sliding frame would recompute every window from scratch, which is quadratic in a dense series. Instead,
    anchors are placed one window width apart, so each window contains exactly one. The window's sum is a forward
    running sum from the anchor plus a backward one. Each row is replicated to the two anchors around it,
    and anchors are processed independently.
    """
    radius_micros = timedelta_to_micros(half_width)
    if radius_micros <= 0:
        raise ValueError(f"half_width must be positive, got {half_width}")
    anchor = f"_at - pmod(_at, {2 * radius_micros})"
    anchored = df.withColumn("_at", epoch_micros(time_col)).withColumn(
        "_anchor", F.expr(f"explode(array({anchor}, {anchor} + {2 * radius_micros}))")
    )

    anchor_window = Window.partitionBy(*keys, "_anchor").rangeBetween(
        Window.unboundedPreceding, radius_micros
    )
    half_windows = [
        (
            F.expr(f"IF(_at >= _anchor, {value_col}, NULL)"),
            anchor_window.orderBy(F.asc("_at")),
        ),
        (
            F.expr(f"IF(_at < _anchor, {value_col}, NULL)"),
            anchor_window.orderBy(F.desc("_at")),
        ),
    ]
    count = sum(F.count(expr).over(window) for expr, window in half_windows)
    total = sum(
        F.coalesce(F.sum(expr).over(window), F.lit(0.0))
        for expr, window in half_windows
    )
    return (
        anchored.withColumns({"neighbour_count": count, "_total": total})
        .where(f"_at >= _anchor - {radius_micros} AND _at < _anchor + {radius_micros}")
        .withColumn(f"mean_{value_col}", F.try_divide("_total", "neighbour_count"))
        .drop("_at", "_anchor", "_total")
    )
