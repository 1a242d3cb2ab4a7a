"""Per-instance workload metrics for a time window, and their HTML report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import any_of
from fleetlens.functions.numbers import MICROS_PER_SECOND
from fleetlens.functions.times import HOUR, timestamp_lit, micros_between, truncate_time
from fleetlens.operators.cpu import DB_TIME, FOREGROUND_CPU
from fleetlens.operators.snapshots import select_snapshot_times
from fleetlens.operators.throughput import READ_BYTES, WRITE_BYTES
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.schemas import INSTANCE_KEY, KEYS, SNAPSHOT_KEY, STATISTIC_KEY

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_TOTAL_STATISTICS = {
    "db_time": DB_TIME,
    "db_cpu": FOREGROUND_CPU,
    "read_bytes": READ_BYTES,
    "write_bytes": WRITE_BYTES,
}
_CAPTIONS = {
    "begin_snap": "Begin snapshot",
    "end_snap": "End snapshot",
    "elapsed_min": "Elapsed (minutes)",
    "db_time_min": "DB time (minutes)",
    "db_cpu_min": "DB CPU (minutes)",
    "read_bytes": "Bytes read",
    "write_bytes": "Bytes written",
    "top_event": "Top wait event",
    "top_sql_id": "Top statement",
}


def resolve_window_ranges(
    snapshots: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Return one snapshot range per instance in the window, from its database's first to last snapshot in it.

    The window is expanded to whole hours and starts an hour early, since a report needs a baseline. The
    ``outcome`` is ``incomplete`` if the instance lacks two distinct endpoint snapshots, ``restarted`` if their
    startup times differ, and ``ok`` otherwise.
    """
    if stop < start:
        raise ValueError(f"The window ends at {stop}, before its start at {start}.")
    snapshot_times = select_snapshot_times(snapshots)
    window_start = truncate_time(timestamp_lit(start), HOUR) - HOUR
    window_end = truncate_time(timestamp_lit(stop), HOUR) + HOUR
    window_snapshots = snapshot_times.where(
        (F.col("begin_time") >= window_start) & (F.col("end_time") < window_end)
    )
    bounds = window_snapshots.groupBy("dbid").agg(
        F.min("snap_id").alias("begin_snap"), F.max("snap_id").alias("end_snap")
    )
    instance_ranges = lookup_join(
        window_snapshots.select(*INSTANCE_KEY).distinct(), bounds, ["dbid"]
    )
    outcome_expr = """CASE WHEN begin_snap = end_snap OR first IS NULL OR last IS NULL THEN 'incomplete'
        WHEN first.startup_time != last.startup_time THEN 'restarted' ELSE 'ok' END"""
    elapsed_minutes = (
        micros_between("first.end_time", "last.end_time") / _MICROS_PER_MINUTE
    )
    return (
        lookup_join(
            _unpivot_range_endpoints(instance_ranges),
            snapshot_times,
            SNAPSHOT_KEY,
            "left",
        )
        .withColumn(
            "found",
            F.expr("IF(end_time IS NULL, NULL, struct(startup_time, end_time))"),
        )
        .groupBy(instance_ranges.columns)
        .agg(
            F.expr("max(IF(is_end, NULL, found)) AS first"),
            F.expr("max(IF(is_end, found, NULL)) AS last"),
        )
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumn("elapsed_min", F.when(F.col("outcome") == "ok", elapsed_minutes))
        .drop("first", "last")
    )


def get_window_snapshot_keys(ranges: DataFrame) -> DataFrame:
    """Return the endpoint snapshot keys of the valid ranges, which bound the fact rows needed for their metrics."""
    return _unpivot_range_endpoints(_filter_valid_ranges(ranges)).select(*SNAPSHOT_KEY)


def compute_window_metrics(
    ranges: DataFrame, counters: DataFrame, sql_stats: DataFrame
) -> DataFrame:
    """Add metrics to the ``ok`` ranges. Ties for top event or statement are broken by name or SQL ID, ascending."""
    valid_ranges = _filter_valid_ranges(ranges)
    return (
        ranges.join(
            _compute_counter_increases(counters, valid_ranges),
            list(INSTANCE_KEY),
            "left",
        )
        .join(_get_top_statements(sql_stats, valid_ranges), list(INSTANCE_KEY), "left")
        .selectExpr(
            *ranges.columns,
            f"db_time / {_MICROS_PER_MINUTE} AS db_time_min",
            f"db_cpu / {_MICROS_PER_MINUTE} AS db_cpu_min",
            "read_bytes",
            "write_bytes",
            "top_event",
            "top_sql_id",
        )
    )


def render_report_page() -> Column:
    """Render a row of :func:`compute_window_metrics` as a single-line HTML page."""
    title = "Workload report for DB: %1$s, Inst: %2$s, Snaps: %3$s-%4$s"
    rows = "".join(
        f"<tr><th>{caption}</th><td>%{index}$s</td></tr>"
        for index, caption in enumerate(_CAPTIONS.values(), 3)
    )
    head = (
        f"<!DOCTYPE html><html><head><meta charset=utf-8><title>{title}</title></head>"
    )
    template = (
        f"{head}<body><h1>{title}</h1><table border=1>{rows}</table></body></html>"
    )
    return F.format_string(template, *map(_escape_html, (*INSTANCE_KEY, *_CAPTIONS)))


def _filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.where("outcome = 'ok'").select(
        *INSTANCE_KEY, "begin_snap", "end_snap"
    )


def _unpivot_range_endpoints(ranges: DataFrame) -> DataFrame:
    return ranges.selectExpr(
        "*", "stack(2, begin_snap, false, end_snap, true) AS (snap_id, is_end)"
    )


def _compute_counter_increases(counters: DataFrame, ranges: DataFrame) -> DataFrame:
    is_event = F.col("stat_group") == "event"
    report_counters = counters.where(
        is_event
        | any_of(statistic.matches() for statistic in _TOTAL_STATISTICS.values())
    )
    values = report_counters.withColumn(
        "value",
        F.when(is_event, F.col("time_waited_micro")).otherwise(F.col("stat_value")),
    )
    increases = (
        lookup_join(values, _unpivot_range_endpoints(ranges), SNAPSHOT_KEY)
        .groupBy(*INSTANCE_KEY, *STATISTIC_KEY)
        .agg(
            F.expr(
                "max(IF(is_end, value, NULL)) - max(IF(is_end, NULL, value)) AS stat_value"
            )
        )
    )
    event_sort_key = F.when(
        is_event & F.isnotnull("stat_value"), F.expr("struct(~stat_value, stat_name)")
    )
    return increases.groupBy(*INSTANCE_KEY).agg(
        *[
            F.max(statistic.value()).alias(name)
            for name, statistic in _TOTAL_STATISTICS.items()
        ],
        F.min(event_sort_key)["stat_name"].alias("top_event"),
    )


def _get_top_statements(sql_stats: DataFrame, ranges: DataFrame) -> DataFrame:
    elapsed_times = sql_stats.select(*KEYS["sql_stats"], "elapsed_time_delta").dropna()
    return (
        lookup_join(
            elapsed_times,
            ranges,
            INSTANCE_KEY,
            "left_semi",
            condition="snap_id > begin_snap AND snap_id <= end_snap",
        )
        .distinct()
        .groupBy(*INSTANCE_KEY, "sql_id")
        .agg(F.sum("elapsed_time_delta").alias("micros"))
        .groupBy(*INSTANCE_KEY)
        .agg(F.expr("min(struct(~micros, sql_id)).sql_id AS top_sql_id"))
    )


def _escape_html(name: str) -> Column:
    text = F.regexp_replace(
        F.coalesce(F.col(name).cast("string"), F.lit("")), r"\p{Cntrl}", " "
    )
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text
