"""CPU usage per instance and snapshot, computed from time model and OS counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_ratio
from fleetlens.functions.times import SECOND, truncate_time
from fleetlens.operators.counters import (
    Statistic,
    pivot_counters,
    compute_snapshot_deltas,
    compute_snapshot_increases,
)
from fleetlens.operators.snapshots import with_run_names
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.storage import materialize

FOREGROUND_CPU = Statistic("time_model", "DB CPU")
BACKGROUND_CPU = Statistic("time_model", "background cpu time")
DB_TIME = Statistic("time_model", "DB time")
HOST_BUSY = Statistic("osstat", "BUSY_TIME")
HOST_IDLE = Statistic("osstat", "IDLE_TIME")
HOST_CPUS = Statistic("osstat", "NUM_CPUS")

CPU_STATISTICS = {"foreground": FOREGROUND_CPU, "background": BACKGROUND_CPU}

# Safety factor applied to measured CPU usage for sizing.
HEADROOM = 1.1

_MICROS_PER_CENTISECOND = 10_000
_NAMED_SNAPSHOT_COLUMNS = (*SNAPSHOT_KEY, "host_name", "instance_name", "end_time")


def compute_vcpu_usage(
    counters: DataFrame,
    snapshots: DataFrame,
    instances: DataFrame,
    factor: float = HEADROOM,
) -> DataFrame:
    """Compute ``vcpu`` as foreground plus background CPU time over wall time, scaled by ``factor``.

    The result is rounded to 2 decimals. Snapshots missing either delta are excluded. A snapshot that follows
    dropped snapshots also includes their CPU time.
    """
    vcpu = round_ratio("cpu_micros", "length_micros", factor=factor)
    return _compute_cpu_time(counters, snapshots, instances).select(
        *_NAMED_SNAPSHOT_COLUMNS, vcpu.alias("vcpu")
    )


def compute_foreground_cpu_rates(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Compute foreground CPU seconds per second for each snapshot that has the counter.

    The rate is null for the first snapshot of a run.
    """
    deltas = compute_snapshot_deltas(
        counters, snapshots, {"cpu": FOREGROUND_CPU}, instances
    )
    return deltas.select(
        *_NAMED_SNAPSHOT_COLUMNS,
        round_ratio("cpu_delta", "length_micros").alias("cpu_per_sec"),
    )


def compute_adjacent_foreground_cpu_rates(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Compute foreground CPU seconds per second between consecutive snapshots.

    A null increase is treated as -1 microsecond.
    """
    increases = compute_snapshot_increases(counters, snapshots, {"cpu": FOREGROUND_CPU})
    rate = round_ratio("coalesce(cpu_rise, -1)", "length_micros")
    return with_run_names(increases, instances).select(
        *_NAMED_SNAPSHOT_COLUMNS, rate.alias("cpu_per_sec")
    )


def compute_vcpu_readings(
    counters: DataFrame, snapshots: DataFrame, **extra_statistics: Statistic
) -> DataFrame:
    """Compute the unrounded ``vcpu`` for each snapshot that directly follows another and has a positive duration.

    Capacity planning uses this series because it is not inflated by snapshot gaps. Each statistic passed as a
    keyword argument is included as a ``<keyword>_rise`` column.
    """
    return to_vcpu_readings(
        compute_snapshot_increases(
            counters, snapshots, CPU_STATISTICS | extra_statistics
        )
    )


def to_vcpu_readings(increases: DataFrame) -> DataFrame:
    """Filter to snapshots with both CPU increases and a positive duration, and add a ``vcpu`` column."""
    valid_increases = increases.where(
        "length_micros > 0 AND foreground_rise IS NOT NULL AND background_rise IS NOT NULL"
    )
    return valid_increases.withColumn(
        "vcpu", F.expr("try_divide(foreground_rise + background_rise, length_micros)")
    )


def build_database_timeline(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Build one vCPU time series per database, covering both two-node clusters and standalone instances.

    Cluster members are identified by the database name with a suffix of 1 or 2. Their rounded usage is summed
    for snapshots present on both nodes, using the first node's timestamp.
    """
    # Use whole hundredths to keep sums exact, so floating-point error does not break deduplication.
    usage = (
        _compute_cpu_time(counters, snapshots, instances)
        .where("length_micros != 0")
        .select(
            "dbid",
            "snap_id",
            "end_time",
            round_ratio("cpu_micros", "length_micros", factor=100, places=0).alias(
                "hundredths"
            ),
            F.expr("""CASE instance_name
            WHEN db_name THEN 'lone' WHEN db_name || '1' THEN 'first' WHEN db_name || '2' THEN 'second'
            END AS role"""),
        )
    )
    usage = materialize(usage.where("role IS NOT NULL"))
    second_node_usage = (
        usage.where("role = 'second'")
        .selectExpr("dbid", "snap_id", "hundredths AS partner")
        .distinct()
    )
    cluster_usage = lookup_join(
        usage.where("role = 'first'"), second_node_usage, ["dbid", "snap_id"]
    )
    return (
        cluster_usage.selectExpr(
            "dbid", "end_time", "(hundredths + partner) / 100 AS vcpu"
        )
        .union(
            usage.where("role = 'lone'").selectExpr(
                "dbid", "end_time", "hundredths / 100"
            )
        )
        .distinct()
    )


def get_host_cpu_counters(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return the distinct raw busy and idle counters by host, instance name and end time truncated to the second."""
    samples = pivot_counters(
        counters, snapshots, {"busy": HOST_BUSY, "idle": HOST_IDLE}
    )
    unpivot_expr = f"stack(2, has_busy, '{HOST_BUSY.name}', busy, has_idle, '{HOST_IDLE.name}', idle)"
    return (
        with_run_names(
            samples.withColumn("end_time", truncate_time("end_time", SECOND)), instances
        )
        .selectExpr("*", f"{unpivot_expr} AS (is_present, stat_name, stat_value)")
        .where("is_present")
        .select("host_name", "instance_name", "stat_name", "end_time", "stat_value")
        .distinct()
    )


def compute_host_busy_share(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute host CPU utilization between consecutive snapshots and the instance's share of the busy time."""
    statistics = {
        "busy": HOST_BUSY,
        "idle": HOST_IDLE,
        "cpus": HOST_CPUS,
        "db_cpu": FOREGROUND_CPU,
    }
    return (
        compute_snapshot_increases(counters, snapshots, statistics)
        .where("busy_rise >= 0 AND idle_rise >= 0")
        .withColumn(
            "busy_pct", F.expr("try_divide(100D * busy_rise, busy_rise + idle_rise)")
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "busy_pct",
            "busy_pct / 100 * cpus AS busy_cpus",
            f"try_divide(db_cpu_rise, {_MICROS_PER_CENTISECOND}D * busy_rise) AS db_share",
        )
    )


def _compute_cpu_time(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return snapshots that have both CPU deltas, with their run names and the summed deltas as ``cpu_micros``."""
    deltas = compute_snapshot_deltas(counters, snapshots, CPU_STATISTICS, instances)
    return deltas.withColumn(
        "cpu_micros", F.expr("foreground_delta + background_delta")
    ).dropna(subset="cpu_micros")
