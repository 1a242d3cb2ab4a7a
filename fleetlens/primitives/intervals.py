"""Split overlapping date intervals into non-overlapping segments.

An interval is a row with a key, ``start_date`` and ``end_date``. A key's sorted distinct dates are its
segment boundaries. Intervals are never joined to every segment they cover, which would be quadratic for a
hot key, and the only window runs over distinct dates, so its size is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize


def split_into_segments(intervals: DataFrame, key: str) -> DataFrame:
    """Return one row per segment, with counts of the intervals that match it exactly and that cover it.

    An inverted interval contributes its two dates as boundaries but covers nothing.
    """
    segments = _sweep_boundaries(intervals, key).where("end_date IS NOT NULL")
    return segments.select(
        key, "start_date", "end_date", "exact_count", "covering_count"
    )


def flatten_intervals(
    intervals: DataFrame, key: str, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Resolve ``value_cols`` for each segment, and flag each key's last segment with ``is_last``.

    A segment produces one row per interval that matches its bounds exactly. If there is none, it produces one row
    with the maximum of each value over the covering intervals, excluding every ID (``id_cols``) that exactly
    matches any segment of the key. If no intervals remain, the values are null.
    """
    intervals = materialize(
        intervals.select(key, "start_date", "end_date", *value_cols)
    )
    boundaries = materialize(_sweep_boundaries(intervals, key))

    starts = boundaries.selectExpr(
        key, "start_date", "position AS first", "segment_count"
    )
    ends = boundaries.selectExpr(key, "start_date AS end_date", "position AS stop")
    spans = lookup_join(
        lookup_join(intervals, starts, [key, "start_date"]), ends, [key, "end_date"]
    )
    exact_matches = spans.where("stop = first + 1")
    matched_ids = exact_matches.select(key, *id_cols).distinct()
    multi_segment_spans = lookup_join(
        spans.where("stop > first + 1"), matched_ids, matched_ids.columns, "left_anti"
    )

    is_last = "position = segment_count - 1 AS is_last"
    unmatched_segments = boundaries.where("end_date IS NOT NULL AND exact_count = 0")
    columns = [key, "start_date", "end_date", *value_cols, is_last]
    filled = _max_over_covering_spans(
        unmatched_segments, multi_segment_spans, key, value_cols
    ).selectExpr(columns)
    return (
        exact_matches.withColumnRenamed("first", "position")
        .selectExpr(columns)
        .union(filled)
    )


def with_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    position: str,
    start: str,
    end: str,
    least_of: str,
) -> DataFrame:
    """Add ``covering_count`` and the minimum ``least_of`` over the ranges that cover each point and share its key.

    ``points`` must be distinct. Positions and bounds can be any long integers, and bounds are inclusive. Each range is
    decomposed into disjoint power-of-two blocks, at most two per size, and a point falls in one block per size. This
    turns the range join into an equi-join on pre-aggregated blocks, regardless of how many ranges overlap.
    """
    top_level_sql = (
        f"coalesce(length(bin(try_add(try_subtract({end}, {start}), 1))) - 1, 63)"
    )
    valid_ranges = ranges.where(f"{start} <= {end}").withColumn(
        "top_level", F.expr(top_level_sql)
    )
    offset_mask = "~shiftleft(-1L, level)"
    block_bounds = {
        "low": F.expr(
            f"shiftright({start}, level) + int(({start} & {offset_mask}) != 0)"
        ),
        "high": F.expr(
            f"shiftright({end}, level) - int(({end} & {offset_mask}) != {offset_mask})"
        ),
    }
    blocks = (
        valid_ranges.withColumn("level", F.expr("explode(sequence(0, top_level))"))
        .withColumns(block_bounds)
        .where("low <= high")
        .withColumn(
            "block",
            F.expr(
                "explode(array(IF(low % 2 != 0, low, NULL), IF(high % 2 = 0, high, NULL)))"
            ),
        )
        .where("block IS NOT NULL")
        .groupBy(*keys, "level", "block")
        .agg(F.count("*").alias("covering_count"), F.min(least_of).alias(least_of))
    )
    top_levels = valid_ranges.groupBy(*keys).agg(F.max("top_level").alias("top_level"))
    point_blocks = (
        lookup_join(points, top_levels, keys, "left")
        .withColumn("level", F.expr("explode(sequence(0, coalesce(top_level, 0)))"))
        .withColumn("block", F.expr(f"shiftright({position}, level)"))
    )
    return (
        lookup_join(point_blocks, blocks, [*keys, "level", "block"], "left")
        .groupBy(points.columns)
        .agg(
            F.expr("coalesce(sum(covering_count), 0) AS covering_count"),
            F.min(least_of).alias(least_of),
        )
    )


def _sweep_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Return one row per key and distinct date, describing the segment that starts on that date.

    A key's last row has a null ``end_date``. A sweep line over the dates counts the open intervals. Of the
    intervals that start on a date, only the shortest can match the segment exactly.
    """
    interval_counts = intervals.groupBy(key, "start_date", "end_date").count()
    events = interval_counts.selectExpr(
        key,
        """stack(2,
            start_date, IF(start_date < end_date, count, 0), IF(start_date < end_date, end_date, NULL),
            end_date, IF(start_date < end_date, -count, 0), NULL) AS (start_date, opened, until)""",
    )
    dates = events.groupBy(key, "start_date").agg(
        F.sum("opened").alias("change"),
        F.min("until").alias("shortest_end"),
        F.min_by("opened", "until").alias("shortest_count"),
    )
    running_window = Window.partitionBy(key).orderBy("start_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = dates.withColumns(
        {
            "end_date": F.lead("start_date").over(running_window),
            "covering_count": F.sum("change").over(running_window),
            "position": F.row_number().over(running_window) - 1,
            "segment_count": F.count("*").over(full_window) - 1,
        }
    )
    exact_count = F.expr("IF(shortest_end = end_date, shortest_count, 0)")
    return boundaries.withColumn("exact_count", exact_count).drop(
        "change", "shortest_end", "shortest_count"
    )


def _max_over_covering_spans(
    segments: DataFrame, spans: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute each segment's maximum values over the spans ``[first, stop)`` that contain its position.

    Block ``b`` at level ``k`` covers the positions from ``b * 2**k`` up to the next block. A span is the union
    of at most two blocks per level, and a position falls in one block per level. Spans and segments can
    therefore be equi-joined on blocks, with each expanding to a logarithmic number of rows.
    """
    max_exprs = [F.max(name).alias(name) for name in value_cols]
    blocks = (
        spans.withColumn(
            "level", F.expr("explode(sequence(0, length(bin(stop - first)) - 1))")
        )
        .withColumns(
            {
                "low": F.expr("shiftright(first - 1, level) + 1"),
                "high": F.expr("shiftright(stop, level)"),
            }
        )
        .where("low < high")
        .withColumn(
            "block",
            F.expr(
                "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL)))"
            ),
        )
        .where("block IS NOT NULL")
        .groupBy(key, "level", "block")
        .agg(*max_exprs)
    )
    segment_cols = [key, "start_date", "end_date", "position", "segment_count"]
    segment_blocks = (
        segments.where("covering_count > 0")
        .withColumn(
            "level", F.expr("explode(sequence(0, length(bin(segment_count)) - 1))")
        )
        .withColumn("block", F.expr("shiftright(position, level)"))
    )
    covered = lookup_join(segment_blocks, blocks, [key, "level", "block"])
    return (
        covered.unionByName(segments, allowMissingColumns=True)
        .groupBy(segment_cols)
        .agg(*max_exprs)
    )
