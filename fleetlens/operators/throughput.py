"""Redo and I/O volumes and rates. All rounding is exact and half away from zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import with_columns_no_pushdown
from fleetlens.functions.numbers import MIB, MICROS_PER_SECOND, round_ratio
from fleetlens.functions.times import whole_seconds_between
from fleetlens.operators.counters import (
    Statistic,
    compute_series_deltas,
    compute_snapshot_deltas,
    compute_snapshot_increases,
)
from fleetlens.operators.snapshots import with_run_names
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.sources.schemas import INSTANCE_KEY, SNAPSHOT_KEY

REDO_BYTES = Statistic("sysstat", "redo size")
READ_BYTES = Statistic("sysstat", "physical read total bytes")
WRITE_BYTES = Statistic("sysstat", "physical write total bytes")
LOGICAL_READ_BYTES = Statistic("sysstat", "logical read bytes from cache")

_IO_CLASSES = ("small_read", "small_write", "large_read", "large_write")
IO_RATE_COLUMNS = tuple(
    f"{io_class}_{unit}_sec" for unit in ("bytes", "reqs") for io_class in _IO_CLASSES
)

_NAME_AND_END_TIME_COLUMNS = ("host_name", "instance_name", "end_time")


def compute_redo_rates(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Compute redo bytes per second between consecutive snapshots, using the later snapshot's times."""
    return with_run_names(
        compute_snapshot_increases(counters, snapshots, {"redo": REDO_BYTES}), instances
    ).select(
        *SNAPSHOT_KEY,
        *_NAME_AND_END_TIME_COLUMNS,
        round_ratio("length_micros", str(MICROS_PER_SECOND), places=0).alias("secs"),
        _per_second("redo_rise", places=2).alias("redo_bytes_sec"),
    )


def compute_daily_redo(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sum redo bytes per instance and day, assigning each snapshot to its start date."""
    return (
        compute_snapshot_deltas(counters, snapshots, {"redo": REDO_BYTES})
        .groupBy(*INSTANCE_KEY, F.to_date("begin_time").alias("redo_day"))
        .agg(F.sum("redo_delta").alias("redo_bytes"))
    )


def compute_read_write_rates(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Compute read, write and total bytes per second for each snapshot that has both counters."""
    deltas = compute_snapshot_deltas(
        counters, snapshots, {"reads": READ_BYTES, "writes": WRITE_BYTES}, instances
    )
    return deltas.where("has_reads AND has_writes").select(
        *SNAPSHOT_KEY,
        *_NAME_AND_END_TIME_COLUMNS,
        _per_second("reads_delta", places=0).alias("read_bytes_sec"),
        _per_second("writes_delta", places=0).alias("write_bytes_sec"),
        _per_second("reads_delta + writes_delta", places=2).alias("io_bytes_sec"),
    )


def compute_io_class_rates(
    io_counters: DataFrame, snapshots: DataFrame, instances: DataFrame, io_kind: str
) -> DataFrame:
    """Compute bytes and requests per second for small and large reads and writes, by ``filetype`` or ``function``.

    Rows with a null in any of the eight deltas are dropped.
    """
    counter_names = [
        f"{io_class}_{unit}"
        for unit in ("megabytes", "reqs")
        for io_class in _IO_CLASSES
    ]
    filtered_counters = io_counters.where(F.col("io_kind") == io_kind)
    deltas = compute_series_deltas(
        filtered_counters,
        snapshots,
        ["io_name"],
        counter_names,
        ["end_time", "length_micros"],
    )
    complete_deltas = with_run_names(
        deltas.dropna(subset=[f"{name}_delta" for name in counter_names]), instances
    )
    byte_rates = {
        f"{c}_bytes_sec": _per_second(f"{c}_megabytes_delta", places=0, unit=MIB)
        for c in _IO_CLASSES
    }
    request_rates = {
        f"{c}_reqs_sec": _per_second(f"{c}_reqs_delta", places=2) for c in _IO_CLASSES
    }
    # Use two projections: with all eight rates in one, codegen emits a method too large for the JVM to compile.
    rates = with_columns_no_pushdown(
        with_columns_no_pushdown(complete_deltas, byte_rates), request_rates
    )
    return rates.select(
        *SNAPSHOT_KEY, "io_name", *_NAME_AND_END_TIME_COLUMNS, *IO_RATE_COLUMNS
    )


def find_logical_read_peaks(
    counters: DataFrame, snapshots: DataFrame, limit: int = 1
) -> DataFrame:
    """Return each instance's top ``limit`` snapshots by bytes read from cache, breaking ties by earliest snapshot."""
    reads = compute_snapshot_deltas(counters, snapshots, {"reads": LOGICAL_READ_BYTES})
    reads = reads.selectExpr(*SNAPSHOT_KEY, "reads_delta AS read_bytes").dropna(
        subset="read_bytes"
    )
    return top_n_per_group(
        reads, INSTANCE_KEY, [F.desc("read_bytes"), "snap_id"], limit
    ).drop("rank_no")


def build_weekly_profile(
    counters: DataFrame,
    snapshots: DataFrame,
    instances: DataFrame,
    statistics: Sequence[Statistic],
) -> DataFrame:
    """Sum the statistics' bytes per second across instances and weeks, grouped by day of week and hour.

    The result is a sum, so it grows with the length of the history; ``day_count`` is the number of days included.
    """
    stats_by_alias = {f"bytes{i}": statistic for i, statistic in enumerate(statistics)}
    delta_columns = [f"{name}_delta" for name in stats_by_alias]
    total_bytes = F.when(
        F.coalesce(*delta_columns).isNotNull(),
        sum(F.coalesce(delta, F.lit(0)) for delta in delta_columns),
    )
    seconds = whole_seconds_between("begin_time", "end_time")
    # Use decimals so that the total does not depend on the order of summation across tasks.
    rate = F.try_divide(
        total_bytes.cast("decimal(19, 0)"), seconds.cast("decimal(12, 0)")
    )
    hourly_rates = (
        compute_snapshot_deltas(counters, snapshots, stats_by_alias, instances)
        .groupBy(
            F.to_date("begin_time").alias("day"),
            F.hour("begin_time").alias("hour_of_day"),
        )
        .agg(F.sum(rate).alias("rate"))
    )
    # The inner round removes precision error in the last digit, so that exact halves round correctly.
    return hourly_rates.groupBy(
        F.date_format("day", "EEEE").alias("day_name"), "hour_of_day"
    ).agg(
        F.expr("double(round(round(sum(rate), 10))) AS bytes_sec"),
        F.count("*").alias("day_count"),
    )


def _per_second(numerator: str, *, places: int, unit: int = 1) -> Column:
    return round_ratio(
        numerator, "length_micros", factor=unit * MICROS_PER_SECOND, places=places
    )
