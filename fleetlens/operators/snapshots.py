"""Filter workload repository snapshots, enrich them with run names, and check their data quality.

A run is an instance's uptime between two restarts, identified by its ``startup_time``. Names and hosts can
change on restart, so they are attributes of the run.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import (
    HOUR,
    timestamp_lit,
    micros_between,
    seconds_between,
    truncate_time,
    whole_seconds_between,
)
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.series import deduplicate_with_previous_row, merge_ranges
from fleetlens.primitives.sizing import estimate_num_partitions
from fleetlens.sources.schemas import (
    FACT_TABLES,
    INSTANCE_KEY,
    KEYS,
    RUN_KEY,
    SNAPSHOT_KEY,
    STATISTIC_KEY,
)


def filter_healthy_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots taken without errors. Those with a null ``error_count`` are excluded."""
    return snapshots.where("error_count < 1")


def filter_recent_snapshots(
    snapshots: DataFrame, as_of: datetime, days: float
) -> DataFrame:
    """Return the snapshots that begin less than ``days`` before ``as_of``."""
    return snapshots.where(
        F.col("begin_interval_time") > timestamp_lit(as_of - timedelta(days=days))
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the key and ``startup_time`` of the snapshot with the highest id for each instance."""
    aggregations = [
        F.max("snap_id").alias("snap_id"),
        F.max_by("startup_time", "snap_id").alias("startup_time"),
    ]
    return snapshots.groupBy(*INSTANCE_KEY).agg(*aggregations)


def compute_id_bounds(df: DataFrame) -> DataFrame:
    """Return each instance's snapshot id range, padded by one on each side, as ``low`` and ``high``."""
    return df.groupBy(*INSTANCE_KEY).agg(
        F.expr("min(snap_id) - 1 AS low"), F.expr("max(snap_id) + 1 AS high")
    )


def filter_within_id_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the rows whose snapshot id is within their instance's bounds, pruning a long history to one batch."""
    return lookup_join(
        df,
        bounds,
        INSTANCE_KEY,
        "left_semi",
        condition="snap_id >= low AND snap_id <= high",
    )


def select_snapshot_times(snapshots: DataFrame) -> DataFrame:
    """Select the snapshot key, ``startup_time``, ``begin_time`` and ``end_time``, without deduplicating."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY,
        "startup_time",
        "begin_interval_time AS begin_time",
        "end_interval_time AS end_time",
    )


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``length_micros``, the duration from ``begin_time`` to ``end_time``."""
    return df.withColumn("length_micros", micros_between("begin_time", "end_time"))


def with_snapshot_times(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the timestamps and duration of each fact's snapshot. Facts with no matching snapshot are dropped."""
    return lookup_join(
        facts,
        with_duration(
            select_snapshot_times(snapshots).dropDuplicates(list(SNAPSHOT_KEY))
        ),
        SNAPSHOT_KEY,
    )


def get_run_names(instances: DataFrame) -> DataFrame:
    """Return one row per run, with its ``db_name``, ``instance_name`` and ``host_name``."""
    return instances.select(
        *RUN_KEY, "db_name", "instance_name", "host_name"
    ).distinct()


def with_run_names(
    df: DataFrame, instances: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the database, instance and host names of each row's run. Unmatched rows are dropped unless ``how="left"``."""
    return lookup_join(df, get_run_names(instances), RUN_KEY, how)


def find_longest_healthy_spans(snapshots: DataFrame, instances: DataFrame) -> DataFrame:
    """Return the longest time spanned by a single run's healthy snapshots, per host and instance name."""
    runs = (
        snapshots.where("error_count = 0 AND snap_status = 0")
        .groupBy(*RUN_KEY)
        .agg(
            whole_seconds_between(
                F.min("begin_interval_time"), F.max("end_interval_time")
            ).alias("span")
        )
    )
    return (
        with_run_names(runs, instances)
        .groupBy("host_name", "instance_name")
        .agg(F.max("span").alias("longest_span_secs"))
    )


def find_history_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that follow a restart or a gap in ids, with the time since the previous snapshot ended."""
    return (
        deduplicate_with_previous_row(
            select_snapshot_times(snapshots), INSTANCE_KEY, "snap_id"
        )
        .select(
            *SNAPSHOT_KEY,
            F.expr("previous.snap_id AS prev_snap_id"),
            F.expr("startup_time != previous.startup_time AS restarted"),
            F.expr("snap_id - previous.snap_id - 1 AS missing_ids"),
            seconds_between("previous.end_time", "begin_time").alias("uncovered_secs"),
        )
        .where("restarted OR missing_ids > 0")
    )


def find_missing_ranges(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each database's maximal id ranges, ``low_snap`` to ``high_snap``, where some instance is missing data.

    ``lacks_snapshots`` is true if the snapshot is missing for an id that lies between two snapshots or has counters.
    ``lacks_counters`` is true if a statistic is missing an id between two of its rows. Ranges are never exploded
    into individual ids.
    """

    def find_id_gaps(df: DataFrame, *series_key: str) -> DataFrame:
        with_previous = deduplicate_with_previous_row(
            df.select(*series_key, "snap_id"), series_key, "snap_id"
        )
        gaps = with_previous.selectExpr(
            "dbid", "previous.snap_id + 1 AS low_snap", "snap_id - 1 AS high_snap"
        )
        return gaps.where("low_snap <= high_snap")

    orphan_keys = lookup_join(
        counters.select(*SNAPSHOT_KEY).distinct(), snapshots, SNAPSHOT_KEY, "left_anti"
    )
    snapshot_gaps = find_id_gaps(snapshots, *INSTANCE_KEY).union(
        orphan_keys.select("dbid", "snap_id", "snap_id")
    )
    counter_gaps = find_id_gaps(counters, *INSTANCE_KEY, *STATISTIC_KEY)
    flagged_gaps = snapshot_gaps.selectExpr(
        "*", "true AS lacks_snapshots", "false AS lacks_counters"
    ).union(counter_gaps.selectExpr("*", "false", "true"))
    return merge_ranges(
        flagged_gaps,
        ["dbid"],
        "low_snap",
        "high_snap",
        lacks_snapshots=F.max,
        lacks_counters=F.max,
    )


def resolve_snapshot_ranges(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``begin_snap`` and ``end_snap`` to distinct requests ``(dbid, start_time, stop_time, ...)``.

    These are the minimum and maximum ids of the database's snapshots that begin at most one hour before
    ``start_time`` and end no later than ``stop_time``, with all times truncated to the hour. A workload report
    needs that earlier snapshot as its baseline.

    The range join is implemented as an equi-join on calendar day against snapshots pre-aggregated by hour, so a
    request is compared only with the hours of its own days. A snapshot or request that ends before it begins is
    exploded to every day between its two timestamps, which keeps the result exact in that case too. A request's
    days are clamped to its database's history, so open-ended requests add no extra cost.
    """
    hourly_snapshots = (
        snapshots.groupBy(
            "dbid",
            truncate_time("begin_interval_time", HOUR).alias("begin_hour"),
            truncate_time("end_interval_time", HOUR).alias("end_hour"),
        )
        .agg(F.min("snap_id").alias("first_snap"), F.max("snap_id").alias("last_snap"))
        .withColumn(
            "day",
            F.expr(
                "explode(sequence(date(least(begin_hour, end_hour)), date(begin_hour)))"
            ),
        )
    )
    history_bounds = snapshots.groupBy("dbid").agg(
        F.expr("date(min(least(begin_interval_time, end_interval_time))) AS first_day"),
        F.expr("date(max(begin_interval_time)) AS last_day"),
    )
    first_day = "greatest(date(least(from_hour, to_hour)), first_day)"
    last_day = "least(date(greatest(from_hour, to_hour)), last_day)"
    days = f"IF(first_day IS NOT NULL AND {first_day} <= {last_day}, sequence({first_day}, {last_day}), NULL)"
    hour_bounds = {
        "from_hour": truncate_time("start_time", HOUR) - HOUR,
        "to_hour": truncate_time("stop_time", HOUR),
    }
    request_windows = lookup_join(
        requests.withColumns(hour_bounds), history_bounds, ["dbid"], "left"
    )
    request_windows = request_windows.withColumn("day", F.explode_outer(F.expr(days)))
    in_window = "begin_hour >= from_hour AND end_hour <= to_hour"
    return (
        lookup_join(
            request_windows,
            hourly_snapshots,
            ["dbid", "day"],
            "left",
            condition=in_window,
        )
        .groupBy(requests.columns)
        .agg(
            F.min("first_snap").alias("begin_snap"),
            F.max("last_snap").alias("end_snap"),
        )
    )


def compute_fact_quality_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, duplicates and distinct orphans (rows with no snapshot) per fact table and database.

    Nearly every key is unique, so map-side aggregation would only fill each task's memory. The keys are first
    repartitioned by snapshot, with a partition count based on their volume, which also co-locates them with
    their snapshots.
    """
    snapshot_keys = (
        tables["db_snapshots"].selectExpr(*SNAPSHOT_KEY, "true AS is_snapshot").dropna()
    )

    def count_by_snapshot(table_name: str) -> DataFrame:
        keys = (
            tables[table_name]
            .selectExpr(*KEYS[table_name], "false AS is_snapshot")
            .unionByName(snapshot_keys, allowMissingColumns=True)
        )
        counts = (
            keys.repartition(estimate_num_partitions(keys), *SNAPSHOT_KEY)
            .groupBy(keys.columns)
            .count()
        )
        return counts.groupBy(F.lit(table_name).alias("table_name"), *SNAPSHOT_KEY).agg(
            F.expr("sum(IF(is_snapshot, 0, count)) AS delivered"),
            F.expr("count_if(NOT is_snapshot) AS different"),
            F.expr("bool_or(is_snapshot) AS is_known"),
        )

    return (
        reduce(DataFrame.union, map(count_by_snapshot, FACT_TABLES))
        .where("different > 0")
        .groupBy("table_name", "dbid")
        .agg(
            F.expr("sum(delivered) AS row_count"),
            F.expr("sum(delivered - different) AS copy_count"),
            F.expr("sum(IF(is_known, 0, different)) AS orphan_count"),
        )
    )
