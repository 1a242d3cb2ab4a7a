"""Streaming jobs that update their output incrementally as input arrives."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import Period
from fleetlens.operators.host_metrics import BUCKET_SECONDS
from fleetlens.operators.rollups import compute_monthly_growth
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.tables import FleetTables
from fleetlens.streaming import watermarked
from fleetlens.streaming.counters import CounterDeltas, VcpuDailyPeaks
from fleetlens.streaming.daily_rollup import DailyRollup
from fleetlens.streaming.follow import append_to_table, run_foreach_batch
from fleetlens.streaming.host_metrics import HostMetricBuckets
from fleetlens.streaming.report_index import ReportIndex


def stream_host_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_seconds: int = BUCKET_SECONDS,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate host metrics into time buckets (five minutes by default), updating them when late samples arrive.

    Maintains the buckets in ``table``, partitioned by day, the underlying ``samples`` and the ``progress`` checkpoint.
    """
    tables = FleetTables(spark, data_dir)
    folder = OutputFolder(spark, output_dir).folder
    buckets = HostMetricBuckets(spark, folder, timedelta(seconds=bucket_seconds))
    run_foreach_batch(
        buckets.prepare(tables.stream("host_files", files_per_batch)),
        buckets.apply,
        folder,
        poll_seconds,
    )
    return buckets.read()


def stream_counter_deltas(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_hours: float = 2,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute counter deltas between consecutive snapshots, writing each once regardless of arrival order.

    Maintains ``table``, values pending a paired value or snapshot in ``waiting``, the IDs of completed pairs in
    ``retired``, and the ``progress`` checkpoint.
    """
    tables = FleetTables(spark, data_dir)
    folder = OutputFolder(spark, output_dir).folder
    deltas = CounterDeltas(spark, folder, timedelta(hours=max_gap_hours))
    input_stream = deltas.prepare(
        tables.stream("counters", files_per_batch), tables.stream("db_snapshots")
    )
    run_foreach_batch(
        input_stream,
        lambda batch: deltas.apply(batch, tables["db_snapshots"]),
        folder,
        poll_seconds,
    )
    return deltas.read()


def stream_vcpu_daily_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each instance's daily mean and peak vCPU, updating them when late counters arrive.

    Maintains ``table``, the underlying ``readings``, pending values in ``waiting``, the IDs of completed pairs in
    ``retired``, and the ``progress`` checkpoint.
    """
    tables = FleetTables(spark, data_dir)
    folder = OutputFolder(spark, output_dir).folder
    peaks = VcpuDailyPeaks(spark, folder)
    input_stream = peaks.prepare(
        tables.stream("counters", files_per_batch), tables.stream("db_snapshots")
    )
    run_foreach_batch(
        input_stream,
        lambda batch: peaks.apply(batch, tables["db_snapshots"]),
        folder,
        poll_seconds,
    )
    return peaks.read()


def workload_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    within: Period | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate each instance's statistics and waits by day into a table that persists after snapshots are purged.

    Maintains ``days``, partitioned by month, and the ``progress`` checkpoint. Only days with new data are recomputed.
    Returns all stored days, or only those that start in the ``within`` period if given.
    """
    tables = FleetTables(spark, data_dir)
    folder = OutputFolder(spark, output_dir).folder
    rollup = DailyRollup(spark, folder)
    input_stream = rollup.prepare(
        tables.stream("counters", files_per_batch), tables.stream("db_snapshots")
    )
    run_foreach_batch(
        input_stream, lambda batch: rollup.apply(batch, tables), folder, poll_seconds
    )
    return rollup.read(within or Period())


def workload_monthly_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    within: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute month-over-month growth of each instance's statistics and waits, including purged history.

    Refreshes the workload_daily_rollup table in ``output_dir`` first.
    """
    return compute_monthly_growth(
        workload_daily_rollup(spark, data_dir, within=within, output_dir=output_dir)
    )


def stream_report_index(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Index HTML reports by database, instance and snapshot range, and identify duplicates.

    Maintains ``table``, the underlying ``listing``, the ``unkeyed`` pages and the ``progress`` checkpoint.
    """
    tables = FleetTables(spark, data_dir)
    folder = OutputFolder(spark, output_dir).folder
    index = ReportIndex(spark, folder)
    run_foreach_batch(
        index.prepare(tables.stream("host_files", files_per_batch)),
        index.apply,
        folder,
        poll_seconds,
    )
    return index.read()


def live_host_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    max_late_minutes: float,
    bucket_seconds: int = BUCKET_SECONDS,
    poll_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate host metrics into time buckets (five minutes by default) for dashboards.

    Each bucket is written once, and later samples are dropped. Maintains ``table`` and the ``progress`` checkpoint.
    """
    files = FleetTables(spark, data_dir).stream("host_files")
    buckets = watermarked.host_buckets(
        files, timedelta(seconds=bucket_seconds), timedelta(minutes=max_late_minutes)
    )
    return append_to_table(
        buckets, OutputFolder(spark, output_dir).folder, poll_seconds
    )


def live_counter_deltas(
    spark: SparkSession,
    data_dir: str,
    *,
    max_late_minutes: float,
    max_gap_hours: float = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute counter deltas for dashboards, using a watermark to bound state and drop counters that arrive too late.

    Maintains ``table`` and the ``progress`` checkpoint. Each run only sees the snapshots that exist when it starts.
    """
    tables = FleetTables(spark, data_dir)
    limits = timedelta(hours=max_gap_hours), timedelta(minutes=max_late_minutes)
    deltas = watermarked.counter_deltas(
        tables.stream("counters"), tables["db_snapshots"], *limits
    )
    return append_to_table(deltas, OutputFolder(spark, output_dir).folder)
