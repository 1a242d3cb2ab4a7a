"""Low-latency host metric and counter delta streams, for dashboards that can ignore rows behind the watermark.

They use bounded streaming state instead of stored history, and work with any append-mode sink. Rows within the
allowed lateness produce the same results as the batch operators.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
    seconds_between,
)
from fleetlens.operators import host_metrics
from fleetlens.operators.snapshots import with_snapshot_times
from fleetlens.sources.schemas import RUN_KEY, SNAPSHOT_KEY, STATISTIC_KEY
from fleetlens.streaming.counters import STREAMED_GROUPS


def host_buckets(
    files: DataFrame, width: timedelta, max_lateness: timedelta
) -> DataFrame:
    """Aggregate a stream of host files into metric buckets. A bucket is emitted once the watermark passes it."""
    samples = host_metrics.filter_samples(host_metrics.parse_sampler_lines(files))
    bucket_start = from_epoch_micros(F.unix_micros("window.start")).alias(
        "bucket_start"
    )
    return (
        _deduplicate_with_watermark(samples, "sample_time", max_lateness)
        .groupBy("host_name", F.window("event_time", _format_duration(width)))
        .agg(*host_metrics.bucket_aggregates())
        .select("host_name", bucket_start, "sample_count", *host_metrics.METRICS)
    )


def counter_deltas(
    counters: DataFrame,
    snapshots: DataFrame,
    max_gap: timedelta,
    max_lateness: timedelta,
) -> DataFrame:
    """Compute deltas between consecutive snapshots with a time-bounded self-join on the counter stream."""
    series_cols = [*RUN_KEY, *STATISTIC_KEY]
    counters_with_times = with_snapshot_times(
        counters.where(F.col("stat_group").isin(*STREAMED_GROUPS)), snapshots
    )
    later = _deduplicate_with_watermark(
        counters_with_times.select(
            *series_cols, "snap_id", "begin_time", "end_time", "stat_value"
        ),
        "end_time",
        max_lateness,
    )
    earlier = later.select(
        [F.col(name).alias(f"earlier_{name}") for name in later.columns]
    )
    same_series = " AND ".join(f"{name} = earlier_{name}" for name in series_cols)
    is_consecutive = f"""snap_id = earlier_snap_id + 1
        AND event_time >= earlier_event_time AND event_time <= earlier_event_time + INTERVAL {_format_duration(max_gap)}"""
    return later.join(earlier, F.expr(f"{same_series} AND {is_consecutive}")).select(
        *SNAPSHOT_KEY,
        *STATISTIC_KEY,
        "end_time",
        F.expr("stat_value - earlier_stat_value AS stat_delta"),
        seconds_between("begin_time", "end_time").alias("secs"),
    )


def _deduplicate_with_watermark(
    df: DataFrame, time_col: Column | str, max_lateness: timedelta
) -> DataFrame:
    # Watermarks require a timezone-aware timestamp, so the wall-clock time is interpreted as UTC.
    events = df.withColumn("event_time", F.timestamp_micros(epoch_micros(time_col)))
    return events.withWatermark("event_time", _format_duration(max_lateness)).distinct()


def _format_duration(duration: timedelta) -> str:
    return f"{timedelta_to_micros(duration)} microseconds"
