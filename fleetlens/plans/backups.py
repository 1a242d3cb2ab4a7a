"""Backup jobs: session history, retention and policy compliance."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import backups
from fleetlens.operators.recovery import compute_log_coverage, compute_recovery_limits
from fleetlens.plans.defaults import AS_OF
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.tables import DbidFilter, FleetTables

# RMAN command that deletes a thread's archived logs up to a sequence number.
_DELETE_COMMAND = "delete noprompt archivelog until sequence %d thread %d;"


def backup_summary(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """Summarize each backup session's read and write volumes and timing, by backup type and level."""
    return backups.summarize_sessions(
        FleetTables(spark, data_dir, dbids)["backup_files"]
    )


def offline_backups_in_business_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    opens: time = time(7),
    closes: time = time(21),
    dbids: DbidFilter = None,
) -> DataFrame:
    """Find offline backups that caused database downtime during business hours."""
    return backups.find_offline_sessions_between(
        FleetTables(spark, data_dir, dbids)["backup_files"], opens, closes
    )


def obsolete_backups_by_window(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find backup pieces that are not needed for recovery within their database's retention window.

    Writes the plan to ``table``.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    return output.write_table(
        backups.find_obsolete_by_window(
            tables["backup_files"], tables["db_catalog"], as_of
        )
    )


def obsolete_backups_by_redundancy(
    spark: SparkSession,
    data_dir: str,
    *,
    redundancy: int = 2,
    as_of: datetime = AS_OF,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find backup pieces that are obsolete if each database retains its latest ``redundancy`` full backups.

    Writes the plan to ``table``.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    return output.write_table(
        backups.find_obsolete_by_redundancy(tables["backup_files"], redundancy, as_of)
    )


def overdue_backups(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    grace_days: int = backups.GRACE_DAYS,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find backup pieces that remain on the backup server after their retention and grace periods.

    Writes the list to ``table``, ordered by database and age.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    pieces = backups.find_overdue_pieces(
        tables["backup_files"], tables["db_catalog"], as_of, grace_days
    )
    return output.write_table(pieces.orderBy("dbid", "completion_time", "record_id"))


def backup_policy_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: int = backups.GRACE_DAYS,
    archive_limit_pct: int = 70,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Check each database's record retention, filespaces, change tracking and archive space against the policy."""
    return backups.check_backup_policy(
        FleetTables(spark, data_dir, dbids)["db_catalog"], grace_days, archive_limit_pct
    )


def backup_cleanup_verdict(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    grace_days: int = backups.GRACE_DAYS,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Run the post-cleanup checks and produce one return code per database for a scheduler to act on."""
    tables = FleetTables(spark, data_dir, dbids)
    return backups.compute_cleanup_return_codes(
        tables["backup_files"], tables["db_catalog"], as_of, grace_days
    )


def archivelog_purge_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = 50,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the highest archived log sequence to purge per thread, retaining the last ``keep`` applied logs.

    Writes ``table`` and ``commands``, with a tab-separated dbid and delete command per line. No command is executed.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    bounds = output.write_table(
        backups.compute_archived_log_purge_bounds(
            tables["backup_files"], tables["db_catalog"], keep
        )
    )
    command = F.format_string(
        f"%d\t{_DELETE_COMMAND}", "dbid", "until_sequence", "log_thread"
    )
    output.write_lines(bounds, command, "commands", order=["dbid", "log_thread"])
    return bounds


def archivelog_sequence_gaps(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """Find gaps in each thread's archived log sequence, which block recovery and standby databases."""
    tables = FleetTables(spark, data_dir, dbids)
    return backups.find_archived_log_gaps(tables["backup_files"], tables["db_catalog"])


def archivelog_backup_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = 50,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the completed backups of each archived log, and flag logs that the next purge would permanently lose.

    Writes ``table`` and ``unsaved``, a CSV of the logs with no backup, ordered by database, thread and sequence.
    """
    tables = FleetTables(spark, data_dir, dbids)
    output = OutputFolder(spark, output_dir, data_dir)
    coverage = compute_log_coverage(
        tables["backup_files"], tables["backup_piece_logs"], tables["db_catalog"], keep
    )
    coverage = output.write_table(coverage)
    sort_columns = ["dbid", "log_thread", "log_sequence", "record_id"]
    output.write_csv(
        coverage.where("copy_count = 0")
        .select(*sort_columns, "lost_if_purged")
        .orderBy(sort_columns),
        "unsaved",
    )
    return coverage


def backup_restore_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Select the backup pieces needed to restore each database or to seed a standby from it.

    Writes the plan to ``table``.
    """
    plan = backups.select_restore_pieces(
        FleetTables(spark, data_dir, dbids)["backup_files"], as_of
    )
    return OutputFolder(spark, output_dir, data_dir).write_table(plan)


def backup_recovery_reach(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """Compute how far backed-up logs can roll each completed backup forward, and which missing log blocks it."""
    tables = FleetTables(spark, data_dir, dbids)
    return compute_recovery_limits(
        tables["backup_files"], tables["backup_piece_logs"], tables["db_catalog"]
    )
