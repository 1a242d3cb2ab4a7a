"""Capacity planning based on vCPU readings (see :func:`fleetlens.operators.cpu.compute_vcpu_readings`)."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MICROS_PER_SECOND, quantile_of_ranked
from fleetlens.functions.times import (
    DAY,
    HOUR,
    timestamp_lit,
    micros_between,
    timedelta_to_micros,
    truncate_time,
)
from fleetlens.operators.cpu import HEADROOM, compute_vcpu_readings
from fleetlens.operators.memory import compute_instance_memory_peaks
from fleetlens.operators.snapshots import with_run_names
from fleetlens.operators.throughput import READ_BYTES, WRITE_BYTES
from fleetlens.primitives.components import connected_components
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import with_group_row_number, top_n_per_group
from fleetlens.primitives.series import with_moving_mean
from fleetlens.sources.schemas import INSTANCE_KEY, SNAPSHOT_KEY
from fleetlens.storage import materialize

# Decimal sums are order-independent, so equal loads tie instead of differing by floating-point error.
_LOAD_DECIMAL_TYPE = "decimal(38, 18)"
# Decimal places used to compare loads. This also absorbs rounding error in the readings themselves.
_COMPARISON_SCALE = 12


def compute_moving_average(readings: DataFrame, half_width: timedelta) -> DataFrame:
    """Compute a centered moving average per instance, over readings that end within ``half_width`` of each row."""
    series = readings.select(*SNAPSHOT_KEY, "end_time", "vcpu")
    return with_moving_mean(series, INSTANCE_KEY, "end_time", "vcpu", half_width)


def get_top_readings(
    readings: DataFrame, instances: DataFrame, limit: int
) -> DataFrame:
    """Return the fleet's top ``limit`` readings, ranked from 1. Runs missing from ``instances`` get null names."""
    top_readings = readings.orderBy(F.desc("vcpu"), *SNAPSHOT_KEY).limit(limit)
    sort_struct = F.struct(
        F.negative("vcpu").alias("order"),
        *SNAPSHOT_KEY,
        "startup_time",
        "end_time",
        "vcpu",
    )
    ranked = (
        top_readings.agg(F.sort_array(F.collect_list(sort_struct)).alias("entries"))
        .select(F.posexplode("entries"))
        .selectExpr("pos + 1 AS rank_no", "col.*")
    )
    return with_run_names(ranked, instances, "left").select(
        "rank_no", *SNAPSHOT_KEY, "host_name", "instance_name", "end_time", "vcpu"
    )


def compute_host_peaks(readings: DataFrame, instances: DataFrame) -> DataFrame:
    """Return the peak hour per host and day, breaking ties by the earliest hour."""
    return (
        _compute_hourly_host_loads(readings, instances)
        .groupBy("host_name", F.to_date("hour").alias("usage_day"))
        .agg(
            F.expr(
                f"min(struct(-round(load, {_COMPARISON_SCALE}), hour, load, instance_count)) AS peak"
            )
        )
        .selectExpr(
            "host_name",
            "usage_day",
            "peak.hour AS peak_hour",
            "peak.load AS peak_vcpu",
            "peak.instance_count",
        )
    )


def compute_daily_peaks(readings: DataFrame) -> DataFrame:
    """Compute the reading count and the mean and peak vCPU per instance and ``begin_time`` date."""
    return readings.groupBy(
        *INSTANCE_KEY, F.to_date("begin_time").alias("usage_day")
    ).agg(
        F.count("*").alias("reading_count"),
        F.avg("vcpu").alias("mean_vcpu"),
        F.max("vcpu").alias("peak_vcpu"),
    )


def build_sizing_profile(
    counters: DataFrame, snapshots: DataFrame, headroom: float = HEADROOM
) -> DataFrame:
    """Compute each instance's mean, exact p95 and peak vCPU with headroom, plus peak I/O rate and peak memory."""
    readings = compute_vcpu_readings(
        counters, snapshots, reads=READ_BYTES, writes=WRITE_BYTES
    ).selectExpr(
        *SNAPSHOT_KEY,
        "vcpu",
        f"try_divide(reads_rise + writes_rise, length_micros / {MICROS_PER_SECOND}) AS io_bytes_sec",
    )
    load_stats = (
        with_group_row_number(readings, INSTANCE_KEY, ["vcpu", "snap_id"], "rank_no")
        .groupBy(*INSTANCE_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            (F.avg("vcpu") * headroom).alias("mean_vcpu"),
            (
                quantile_of_ranked("vcpu", "rank_no", "group_size", 0.95) * headroom
            ).alias("p95_vcpu"),
            (F.max("vcpu") * headroom).alias("peak_vcpu"),
            F.max("io_bytes_sec").alias("peak_io_bytes_sec"),
        )
    )
    return load_stats.join(
        compute_instance_memory_peaks(counters), list(INSTANCE_KEY), "left"
    )


def compute_hourly_quantiles(readings: DataFrame, accuracy: int) -> DataFrame:
    """Approximate fleet-wide p50, p95 and p99 vCPU by hour of day, with a rank error of at most ``1 / accuracy``."""
    return (
        readings.groupBy(F.hour("begin_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx("vcpu", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "hour_of_day",
            "reading_count",
            "q[0] AS p50_vcpu",
            "q[1] AS p95_vcpu",
            "q[2] AS p99_vcpu",
        )
    )


def fit_growth_trend(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Fit a least-squares line per instance and return its slope per day and its value at ``as_of``."""
    readings_with_days = readings.withColumn(
        "days",
        micros_between(timestamp_lit(as_of), "end_time") / timedelta_to_micros(DAY),
    )
    return readings_with_days.groupBy(*INSTANCE_KEY).agg(
        F.count("*").alias("reading_count"),
        F.expr(
            "IF(min(days) < max(days), regr_slope(vcpu, days), NULL) AS vcpu_per_day"
        ),
        F.expr(
            "IF(min(days) < max(days), regr_intercept(vcpu, days), NULL) AS vcpu_now"
        ),
    )


def assign_migration_groups(instances: DataFrame) -> DataFrame:
    """Assign each host to a migration group: the connected component of hosts linked by shared databases.

    Each database adds edges only from its hosts to its minimum host name, which yields the same components
    as linking every pair.
    """
    placements = (
        instances.where("host_name IS NOT NULL").select("dbid", "host_name").distinct()
    )
    min_hosts = placements.groupBy("dbid").agg(F.min("host_name").alias("home"))
    placements = materialize(lookup_join(placements, min_hosts, ["dbid"]))
    components = connected_components(placements.select("host_name", "home")).toDF(
        "host_name", "root"
    )

    hosts = placements.groupBy("host_name").agg(
        F.expr("count_if(host_name = home) AS home_count")
    )
    members = lookup_join(hosts, components, ["host_name"], "left").withColumn(
        "group_name", F.coalesce("root", "host_name")
    )
    group_counts = members.groupBy("group_name").agg(
        F.count("*").alias("host_count"), F.sum("home_count").alias("db_count")
    )
    return lookup_join(
        members.select("host_name", "group_name"), group_counts, ["group_name"]
    )


def compute_group_sizing(
    readings: DataFrame, instances: DataFrame, headroom: float = HEADROOM
) -> DataFrame:
    """Compute the vCPUs each migration group needs with its hosts sized separately and as a shared pool.

    A pool needs only the peak of the summed load, which is lower when the hosts peak at different times.
    """
    host_loads = materialize(
        lookup_join(
            _compute_hourly_host_loads(readings, instances),
            assign_migration_groups(instances),
            ["host_name"],
        )
    )
    separate_sizing = (
        host_loads.groupBy("group_name", "host_count", "db_count", "host_name")
        .agg(F.max("load").alias("load"))
        .groupBy("group_name", "host_count", "db_count")
        .agg((F.sum("load") * headroom).alias("separate_vcpu"))
    )
    pooled_sizing = (
        host_loads.groupBy("group_name", "hour")
        .agg(F.sum("load").alias("load"))
        .groupBy("group_name")
        .agg((F.max("load") * headroom).alias("pooled_vcpu"))
    )
    return separate_sizing.join(pooled_sizing, "group_name")


def find_lowest_load_windows(readings: DataFrame, window_hours: int) -> DataFrame:
    """Find each database's window of ``window_hours`` clock hours with the lowest typical load; it may span midnight.

    The typical load for an hour of day is the sum of the instances' mean readings in that hour. A window
    qualifies only if every hour has readings. Ties are broken by the earliest start hour.
    """
    if not 1 <= window_hours <= 24:
        raise ValueError(f"hours must be from 1 to 24, got {window_hours}")
    windows = (
        readings.groupBy(*INSTANCE_KEY, F.hour("begin_time").alias("hour"))
        .agg(F.avg("vcpu").alias("vcpu"))
        .groupBy("dbid", "hour")
        .agg(F.sum(F.col("vcpu").cast(_LOAD_DECIMAL_TYPE)).alias("load"))
        .withColumn(
            "start_hour",
            F.expr(
                f"explode(transform(sequence(0, {window_hours - 1}), ago -> pmod(hour - ago, 24)))"
            ),
        )
        .groupBy("dbid", "start_hour")
        .agg(
            F.expr(f"double(sum(load)) / {window_hours} AS mean_vcpu"),
            F.count("*").alias("known_hours"),
        )
        .where(F.col("known_hours") == window_hours)
    )
    return top_n_per_group(
        windows, ["dbid"], [F.round("mean_vcpu", _COMPARISON_SCALE), "start_hour"], 1
    ).selectExpr(
        "dbid",
        "start_hour",
        f"(start_hour + {window_hours}) % 24 AS end_hour",
        "mean_vcpu",
    )


def _compute_hourly_host_loads(readings: DataFrame, instances: DataFrame) -> DataFrame:
    """Compute the ``load`` per host and clock ``hour`` as the sum of its instances' mean readings."""
    return (
        with_run_names(readings, instances.where("host_name IS NOT NULL"))
        .groupBy(
            "host_name", truncate_time("begin_time", HOUR).alias("hour"), *INSTANCE_KEY
        )
        .agg((_exact_sum("vcpu") / F.count("*")).alias("vcpu"))
        .groupBy("host_name", "hour")
        .agg(_exact_sum("vcpu").alias("load"), F.count("*").alias("instance_count"))
    )


def _exact_sum(load_column: str) -> Column:
    return F.sum(F.col(load_column).cast(_LOAD_DECIMAL_TYPE)).cast("double")
