"""Retention jobs for audit rows, snapshots and files."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.operators import retention
from fleetlens.operators.catalog import plan_audit_purges
from fleetlens.operators.retention import STANDARD_FILE_RULES, FileRule
from fleetlens.plans.defaults import AS_OF
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.schemas import FACT_TABLES
from fleetlens.sources.tables import DbidFilter, FleetTables, table_path

_RETAINED_SUBDIR = "survivors"


def purge_audit_trails(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Retain and return the audit rows within the retention period, set by the required ``days`` argument.

    Writes the ``survivors`` data folder. The source is not modified, so an interrupted job can safely be rerun.
    """
    retained_rows = retention.filter_retained_audit_rows(
        FleetTables(spark, data_dir)["audit_records"], as_of, days
    )
    return OutputFolder(spark, output_dir, data_dir).write_table(
        retained_rows, table_path(_RETAINED_SUBDIR, "audit_records")
    )


def audit_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge the audit trails using the standard 30-day retention policy.

    Writes the ``survivors`` data folder.
    """
    return purge_audit_trails(
        spark, data_dir, days=30, as_of=as_of, output_dir=output_dir
    )


def audit_purge_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    min_free_mib: float = 50,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Determine whether each database's audit table must be truncated or has enough free space for a partial purge.

    Writes the plan to ``table``.
    """
    plan = plan_audit_purges(
        FleetTables(spark, data_dir, dbids)["db_catalog"], min_free_mib
    )
    return OutputFolder(spark, output_dir, data_dir).write_table(plan)


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    retention_minutes: int = 43_200,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge expired snapshots and their fact rows, and return the purge counts.

    Writes the ``survivors`` data folder. The source is not modified, so an interrupted job can safely be rerun.
    """
    cutoff = as_of - timedelta(minutes=retention_minutes)
    return _run_purge(
        spark,
        data_dir,
        output_dir,
        partial(retention.without_expired_snapshots, cutoff=cutoff),
    )


def purge_snapshot_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge the snapshots and fact rows in the requested ``(dbid, low_snap, high_snap)`` ranges.

    Writes the ``survivors`` data folder and returns purge counts with the min and max requested snapshot per database.
    """
    counts = _run_purge(
        spark,
        data_dir,
        output_dir,
        partial(retention.without_snapshot_ranges, requests=requests),
    )
    bounds = requests.groupBy("dbid").agg(
        F.min("low_snap").alias("low_snap"), F.max("high_snap").alias("high_snap")
    )
    return lookup_join(counts, bounds, ["dbid"], "left").select(
        "table_name",
        "dbid",
        "low_snap",
        "high_snap",
        "rows_before",
        "rows_removed",
        "rows_after",
    )


def file_retention_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[FileRule] = STANDARD_FILE_RULES,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Determine whether to delete, compress or keep each listed file under the given retention rules.

    Writes the plan to ``table`` without modifying any source files.
    """
    plan = retention.plan_file_actions(
        FleetTables(spark, data_dir).listing(), rules, as_of
    )
    return OutputFolder(spark, output_dir, data_dir).write_table(plan)


def file_retention_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[FileRule] = STANDARD_FILE_RULES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count the files matching each retention rule before and after a purge, and the bytes it would free."""
    return retention.count_files_by_rule(
        FleetTables(spark, data_dir).listing(), rules, as_of
    )


def backup_log_rotation(
    spark: SparkSession, data_dir: str, *, keep: int = 20, output_dir: str | None = None
) -> DataFrame:
    """Plan log rotation, retaining the latest ``keep`` logs per backup job, or ten times as many for log backups.

    Writes the plan to ``table`` without modifying any source files.
    """
    plan = retention.plan_job_log_rotation(FleetTables(spark, data_dir).listing(), keep)
    return OutputFolder(spark, output_dir, data_dir).write_table(plan)


def _run_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    survivors_of: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]],
) -> DataFrame:
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, data_dir)
    source_tables = {name: tables[name] for name in ("db_snapshots", *FACT_TABLES)}
    retained_tables = survivors_of(source_tables)
    writes = [
        partial(output.write_table, df, table_path(_RETAINED_SUBDIR, name))
        for name, df in retained_tables.items()
    ]
    return retention.compute_purge_counts(
        source_tables, dict(zip(retained_tables, run_concurrently(spark, *writes)))
    )
