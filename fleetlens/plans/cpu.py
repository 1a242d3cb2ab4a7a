"""CPU usage jobs for instances and hosts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.functions.text import join_fields, format_two_decimals
from fleetlens.functions.times import Period, format_time
from fleetlens.operators import cpu
from fleetlens.operators.catalog import is_storage_manager
from fleetlens.operators.snapshots import (
    filter_healthy_snapshots,
    filter_recent_snapshots,
)
from fleetlens.plans.defaults import AS_OF, RECORD_MARKER
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.sources.tables import DbidFilter, FleetTables

_EXPORT_TIME_FORMAT = "yyyy-MM-dd-HH-mm-ss"


def vcpu_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 300,
    headroom: float = cpu.HEADROOM,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute vCPU usage per instance and healthy snapshot, including headroom for sizing.

    Writes ``table`` and ``csv``.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    snapshots = filter_healthy_snapshots(
        filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    )
    counters = tables.around(snapshots)["counters"]
    usage = output.write_table(
        cpu.compute_vcpu_usage(counters, snapshots, tables["db_instances"], headroom)
    )
    output.write_csv(usage)
    return usage


def fleet_vcpu_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 90,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the vCPU usage of all databases, or those in ``dbids``, as tagged records for downstream tools.

    Writes ``table``, the tagged ``lines``, and ``csv``: the same records prefixed with the dbid instead of the marker.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    snapshots = filter_healthy_snapshots(
        filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    )
    instances = tables["db_instances"].where(~is_storage_manager("instance_name"))
    usage = output.write_table(
        cpu.compute_vcpu_usage(
            tables.around(snapshots)["counters"], snapshots, instances
        )
    )

    fields = [
        F.lit("cpu").alias("record_tag"),
        "host_name",
        "snap_id",
        "instance_name",
        format_time("end_time", "yyyy-MM-dd HH:mm").alias("snap_time"),
        format_two_decimals("vcpu").alias("vcpu"),
    ]
    line = F.concat(F.lit(RECORD_MARKER), join_fields(",", *fields)).alias("line")
    run_concurrently(
        spark,
        lambda: output.write_lines(usage, line),
        lambda: output.write_csv(usage.select("dbid", *fields)),
    )
    return usage.select(*SNAPSHOT_KEY, "vcpu", line)


def cpu_minutes_per_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 7,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute CPU minutes per hour for each instance and recent healthy snapshot, without headroom."""
    tables = FleetTables(spark, data_dir, dbids)
    snapshots = filter_healthy_snapshots(
        filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    )
    usage = cpu.compute_vcpu_usage(
        tables.around(snapshots)["counters"],
        snapshots,
        tables["db_instances"],
        factor=60,
    )
    return usage.withColumnRenamed("vcpu", "cpu_minutes")


def db_cpu_per_second(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute foreground CPU seconds per second over each instance's full history.

    Writes ``table`` and sorted ``lines``.
    """
    tables = FleetTables(spark, data_dir, dbids).during(period)
    output = OutputFolder(spark, output_dir, data_dir)
    rates = cpu.compute_foreground_cpu_rates(
        tables["counters"], tables["db_snapshots"], tables["db_instances"]
    )
    rates = output.write_table(rates)
    fields = [
        "host_name",
        "instance_name",
        format_time("end_time", _EXPORT_TIME_FORMAT),
        format_two_decimals("cpu_per_sec"),
    ]
    output.write_lines(
        rates, join_fields("|", F.lit("!DbStatCpu"), *fields), order=["line"]
    )
    return rates


def db_cpu_adjacent(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute foreground CPU per second between adjacent healthy snapshots only, so gaps cannot inflate the rate.

    Writes ``table`` and ``csv``.
    """
    tables = FleetTables(spark, data_dir, dbids).during(period)
    output = OutputFolder(spark, output_dir, data_dir)
    snapshots = filter_healthy_snapshots(tables["db_snapshots"])
    rates = output.write_table(
        cpu.compute_adjacent_foreground_cpu_rates(
            tables["counters"], snapshots, tables["db_instances"]
        )
    )
    output.write_csv(rates)
    return rates


def os_cpu_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the operating system's raw busy and idle counters by host, instance and time.

    Writes ``table`` and sorted ``lines``.
    """
    tables = FleetTables(spark, data_dir, dbids).during(period)
    output = OutputFolder(spark, output_dir, data_dir)
    counters = cpu.get_host_cpu_counters(
        tables["counters"], tables["db_snapshots"], tables["db_instances"]
    )
    counters = output.write_table(counters)
    fields = [
        "host_name",
        "instance_name",
        "stat_name",
        format_time("end_time", _EXPORT_TIME_FORMAT),
        "stat_value",
    ]
    output.write_lines(
        counters, join_fields("|", F.lit("!SysStatCpu"), *fields), order=["line"]
    )
    return counters


def host_cpu_busy_share(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute host CPU utilization for each instance and snapshot, and the instance's share of it."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return cpu.compute_host_busy_share(tables["counters"], tables["db_snapshots"])


def cluster_vcpu_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 90,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Build one vCPU timeline per database that continues when a two-node cluster becomes a single instance."""
    tables = FleetTables(spark, data_dir, dbids)
    snapshots = filter_recent_snapshots(tables["db_snapshots"], as_of, days)
    return cpu.build_database_timeline(
        tables.around(snapshots)["counters"], snapshots, tables["db_instances"]
    )
