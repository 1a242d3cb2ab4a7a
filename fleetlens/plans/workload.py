"""Workload analysis jobs for counters, I/O, redo, wait events and memory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import join_fields, format_two_decimals
from fleetlens.functions.times import Period, format_time
from fleetlens.operators import comparison, memory, parameters, throughput, waits
from fleetlens.operators.counters import (
    CUMULATIVE_GROUPS,
    Statistic,
    compute_all_deltas,
)
from fleetlens.operators.snapshots import (
    filter_healthy_snapshots,
    get_latest_snapshots,
    filter_recent_snapshots,
)
from fleetlens.operators.window_report import (
    render_report_page,
    compute_window_metrics,
    resolve_window_ranges,
    get_window_snapshot_keys,
)
from fleetlens.plans.defaults import (
    AFTERNOON,
    AS_OF,
    MORNING,
    RECORD_MARKER,
    WORKING_DAY,
)
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.schemas import INSTANCE_KEY
from fleetlens.sources.tables import DbidFilter, FleetTables
from fleetlens.storage import materialize, release


def counter_deltas(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: Sequence[str] = CUMULATIVE_GROUPS,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute the per-snapshot delta of every cumulative counter. Deltas never span a restart."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return compute_all_deltas(tables["counters"], tables["db_snapshots"], groups)


def redo_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_instances: Sequence[str] = ("awr",),
    period: Period | None = None,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute redo bytes per second between consecutive snapshots of each named instance.

    The instance that hosts the repository is excluded by default. Writes ``table`` and sorted
    ``lines``, in the format that ``redo_table_upsert`` loads.
    """
    tables = FleetTables(spark, data_dir, dbids).during(period)
    output = OutputFolder(spark, output_dir, data_dir)
    name = F.col("instance_name")
    instances = tables["db_instances"].where(
        name.isNotNull() & ~name.isin(list(excluded_instances))
    )
    rates = output.write_table(
        throughput.compute_redo_rates(
            tables["counters"], tables["db_snapshots"], instances
        )
    )
    time = format_time("end_time", "yyyyMMdd-HH:mm")
    rate = format_two_decimals("redo_bytes_sec")
    line = join_fields(
        "|", "host_name", "snap_id", "dbid", "instance_name", time, "secs", rate
    )
    output.write_lines(
        rates, line, order=["dbid", "instance_name", "snap_id", "instance_number"]
    )
    return rates


def redo_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 90,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute daily redo volume per instance, for sizing archive storage and standby links."""
    tables = FleetTables(spark, data_dir, dbids)
    snapshots = filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    return throughput.compute_daily_redo(
        tables.around(snapshots)["counters"], snapshots
    )


def io_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 30,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute read and write bytes per second for each instance and recent snapshot."""
    tables = FleetTables(spark, data_dir, dbids)
    snapshots = filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    return throughput.compute_read_write_rates(
        tables.around(snapshots)["counters"], snapshots, tables["db_instances"]
    )


def io_by_filetype(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 1,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the rates of small and large reads and writes per file type.

    Writes ``table`` and ``lines``, with each line prefixed by the record marker.
    """
    return _build_io_rates(spark, data_dir, dbids, "filetype", as_of, days, output_dir)


def io_by_function(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 30,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the rates of small and large reads and writes per I/O function.

    Writes ``table`` and ``lines``, with each line prefixed by the record marker.
    """
    return _build_io_rates(spark, data_dir, dbids, "function", as_of, days, output_dir)


def peak_logical_reads(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 90,
    limit: int = 1,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Find the snapshots with the most logical reads per instance, to help locate expensive SQL."""
    tables = FleetTables(spark, data_dir, dbids)
    snapshots = filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    return throughput.find_logical_read_peaks(
        tables.around(snapshots)["counters"], snapshots, limit
    )


def weekly_io_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    instance_names: Sequence[str] | None = None,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute combined read and write throughput by weekday and hour, for the fleet or the given instances."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return _build_weekly_profile(
        tables, instance_names, throughput.READ_BYTES, throughput.WRITE_BYTES
    )


def weekly_write_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    instance_names: Sequence[str] | None = None,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute write throughput by weekday and hour, for the fleet or the given instances."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return _build_weekly_profile(tables, instance_names, throughput.WRITE_BYTES)


def weekly_redo_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    instance_names: Sequence[str] | None = None,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute redo throughput by weekday and hour, for the fleet or the given instances."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return _build_weekly_profile(tables, instance_names, throughput.REDO_BYTES)


def wait_event_deltas(
    spark: SparkSession,
    data_dir: str,
    *,
    event: str = "direct path read",
    as_of: datetime = AS_OF,
    days: float = 3,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute the wait count and wait time of one event for each instance and recent snapshot."""
    tables = FleetTables(spark, data_dir, dbids)
    snapshots = filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    return waits.compute_event_deltas(
        tables.around(snapshots)["counters"], snapshots, event
    )


def top_wait_events(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 5,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return the top events by wait time for each database and day."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return waits.get_top_wait_events(tables["counters"], tables["db_snapshots"], limit)


def max_pga(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute peak process memory (PGA) per instance name."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return memory.compute_pga_peaks(
        tables["counters"], tables["db_snapshots"], tables["db_instances"]
    )


def latest_memory_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return each instance's shared (SGA) and process (PGA) memory settings as of its latest snapshot."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    latest = get_latest_snapshots(tables["db_snapshots"])
    return memory.get_snapshot_memory_settings(
        tables.around(latest)["counters"], latest, tables["db_instances"]
    )


def parameter_history(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return the validity period of each parameter value per instance, and whether it began with a restart."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return parameters.build_validity_periods(tables["counters"], tables["db_snapshots"])


def cluster_parameter_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag: int = 24,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Find cluster members whose latest parameters differ from their cluster's, which changes behaviour on failover.

    An instance whose latest snapshot is more than ``max_lag`` ids behind is treated as retired.
    """
    tables = FleetTables(spark, data_dir, dbids).during(period)
    members = parameters.get_cluster_members(tables["db_snapshots"], max_lag)
    return parameters.find_parameter_drift(tables.around(members)["counters"], members)


def workload_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = WORKING_DAY[0],
    stop: datetime = WORKING_DAY[1],
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each instance's snapshot range, load, I/O, top wait event and top SQL statement in a time window.

    Writes an HTML page under ``reports/<window>`` for each instance that has metrics. Pages for other windows and
    unselected databases are left unchanged.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    ranges = materialize(resolve_window_ranges(tables["db_snapshots"], start, stop))
    facts = tables.around(get_window_snapshot_keys(ranges))
    metrics = materialize(
        compute_window_metrics(ranges, facts["counters"], facts["sql_stats"])
    )
    release(ranges)
    window = f"{start:%Y%m%dT%H%M}-{stop:%Y%m%dT%H%M}"
    output.write_pages(
        metrics.where("outcome = 'ok'"),
        render_report_page(),
        INSTANCE_KEY,
        f"reports/{window}",
    )
    return metrics


def workload_period_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    before: Period = MORNING,
    after: Period = AFTERNOON,
    min_factor: float = 1.5,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compare each database's statistics and waits in two periods (e.g. around a cutover) and flag the changes."""
    fleet = FleetTables(spark, data_dir, dbids)
    period_tables = fleet.during(before), fleet.during(after)
    rates = [
        comparison.compute_statistic_rates(
            tables["counters"], filter_healthy_snapshots(tables["db_snapshots"])
        )
        for tables in period_tables
    ]
    return comparison.compare_rates(*rates, min_factor)


def _build_io_rates(
    spark: SparkSession,
    data_dir: str,
    dbids: DbidFilter,
    io_kind: str,
    as_of: datetime,
    days: float,
    output_dir: str | None,
) -> DataFrame:
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    snapshots = filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    io_counters = tables.around(snapshots)["io_counters"]
    rates = output.write_table(
        throughput.compute_io_class_rates(
            io_counters, snapshots, tables["db_instances"], io_kind
        )
    )
    record = join_fields(
        ",",
        "host_name",
        "instance_number",
        "snap_id",
        "instance_name",
        format_time("end_time", "yyyyMMdd HH:mm"),
        "io_name",
        *[
            format_two_decimals(name) if "_reqs_" in name else name
            for name in throughput.IO_RATE_COLUMNS
        ],
    )
    output.write_lines(rates, F.concat(F.lit(RECORD_MARKER), record))
    return rates


def _build_weekly_profile(
    tables: FleetTables, instance_names: Sequence[str] | None, *statistics: Statistic
) -> DataFrame:
    instances = tables["db_instances"]
    if instance_names is not None:
        instances = instances.where(F.col("instance_name").isin(list(instance_names)))
    return throughput.build_weekly_profile(
        tables["counters"],
        filter_healthy_snapshots(tables["db_snapshots"]),
        instances,
        statistics,
    )
