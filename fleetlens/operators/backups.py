"""Backup session summaries, obsolete piece detection and backup policy checks.

These functions only report and plan. None of them deletes a backup.
"""

from datetime import datetime, time
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import any_of
from fleetlens.functions.numbers import GIB, round_ratio
from fleetlens.functions.text import file_name
from fleetlens.functions.times import (
    DAY,
    HOUR,
    timestamp_lit,
    micros_between,
    timedelta_to_micros,
    truncate_time,
)
from fleetlens.primitives.joins import lookup_join, salted_lookup_join
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.primitives.series import with_previous_non_null

SESSION_KEY = ("dbid", "session_recid", "session_stamp")

# Days past retention that a backup must stay on record and may stay on the backup server.
GRACE_DAYS = 15
# Path substring that identifies a level-0 piece, and the filespace types that hold database backups.
LEVEL0_MARKER = "BDB_IL0"
BACKUP_FILESPACE_TYPES = ("API:", "JFS")

_IS_FULL = "backup_type = 'D' OR incremental_level = 0"
_RESTORE_ROLE_EXPR = f"""CASE WHEN {_IS_FULL} THEN 'base' WHEN backup_type = 'L' THEN 'logs'
    WHEN backup_type = 'I' OR incremental_level > 0 THEN 'incremental' END"""

# Return codes of the post-cleanup checks. Order matters: the first matching condition wins.
_RETURN_CODES = {
    28: "uses_catalog IS NOT TRUE AND keep_time_days IS NULL",
    21: "uses_catalog IS NOT TRUE AND keep_time_days < target_days",
    22: "uses_catalog AND recovery_window_days < target_days",
    26: "overdue_pieces > 0",
    23: "filespace_count = 0",
    27: "filespace_count > 1",
}


def filter_backup_pieces(backup_files: DataFrame) -> DataFrame:
    """Return the backup pieces, excluding archived logs."""
    return backup_files.where("file_kind = 'piece'")


def aggregate_session_times(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per session with ``start_time``, ``stop_time`` and ``is_finished``."""
    return (
        pieces.dropna(subset=list(SESSION_KEY))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("completion_time").alias("stop_time"),
            F.expr(
                "bool_and(start_time IS NOT NULL AND completion_time IS NOT NULL) AS is_finished"
            ),
        )
    )


def get_session_windows(backup_files: DataFrame) -> DataFrame:
    """Return the ``start_time`` and ``stop_time`` of each backup session."""
    return aggregate_session_times(filter_backup_pieces(backup_files)).select(
        *SESSION_KEY, "start_time", "stop_time"
    )


def summarize_sessions(backup_files: DataFrame) -> DataFrame:
    """Return input and output GiB and start and end hour per session, type and level, excluding log backups."""
    return (
        _deduplicate_pieces(
            filter_backup_pieces(backup_files).where("backup_type != 'L'"),
            "backup_type",
        )
        .groupBy(*SESSION_KEY, "backup_type", "incremental_level")
        .agg(
            round_ratio("sum(original_input_bytes)", factor=Fraction(1, GIB)).alias(
                "input_gib"
            ),
            round_ratio("sum(output_bytes)", factor=Fraction(1, GIB)).alias(
                "output_gib"
            ),
            truncate_time(F.min("start_time"), HOUR).alias("start_hour"),
            truncate_time(F.max("completion_time"), HOUR).alias("end_hour"),
        )
    )


def find_offline_sessions_between(
    backup_files: DataFrame, window_start: time, window_end: time
) -> DataFrame:
    """Return offline sessions that started after ``window_start`` and by ``window_end``, at minute precision."""
    start_minute = F.expr("hour(started_at) * 60 + minute(started_at)")
    return (
        _deduplicate_pieces(
            filter_backup_pieces(backup_files)
            .where("backup_mode = 'OFFLINE'")
            .dropna(subset=list(SESSION_KEY))
        )
        .groupBy(*SESSION_KEY)
        .agg(F.min("start_time").alias("started_at"), F.count("*").alias("piece_count"))
        .where(
            (start_minute > window_start.hour * 60 + window_start.minute)
            & (start_minute <= window_end.hour * 60 + window_end.minute)
        )
    )


def find_obsolete_by_window(
    backup_files: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Return pieces older than the full backup needed to recover to the start of the retention window."""
    anchors = (
        lookup_join(
            _get_finished_full_backups(backup_files),
            catalog.select("dbid", "retention_days"),
            ["dbid"],
        )
        .where(_age("stop_time", as_of) >= _days_to_micros("retention_days"))
        .groupBy("dbid")
        .agg(F.max("start_time").alias("anchor_time"))
    )
    return _filter_pieces_before_anchor(backup_files, anchors, as_of)


def find_obsolete_by_redundancy(
    backup_files: DataFrame, redundancy: int, as_of: datetime
) -> DataFrame:
    """Return pieces older than each database's latest ``redundancy`` full backups."""
    if redundancy < 1:
        raise ValueError(f"redundancy must be at least 1, got {redundancy}")
    anchors = (
        top_n_per_group(
            _get_finished_full_backups(backup_files),
            ["dbid"],
            _latest_first_order(),
            redundancy,
        )
        .where(F.col("rank_no") == redundancy)
        .selectExpr("dbid", "start_time AS anchor_time")
    )
    return _filter_pieces_before_anchor(backup_files, anchors, as_of)


def find_overdue_pieces(
    backup_files: DataFrame, catalog: DataFrame, as_of: datetime, grace_days: int
) -> DataFrame:
    """Return pieces still on the backup server after the retention and grace periods have expired.

    Each row includes its database's overdue piece count and last level-0 backup time, which should be
    checked before anything is deleted.
    """
    pieces = _get_server_pieces(backup_files, catalog, as_of, grace_days)
    level0_time = F.when(
        F.col("piece_path").contains(LEVEL0_MARKER), F.col("completion_time")
    )
    database_stats = pieces.groupBy("dbid").agg(
        F.count_if("is_overdue").alias("overdue_count"),
        F.max(level0_time).alias("last_level0_time"),
    )
    overdue_pieces = pieces.where("is_overdue").select(
        "record_id",
        "dbid",
        file_name("piece_path").alias("piece_name"),
        "completion_time",
    )
    return salted_lookup_join(overdue_pieces, database_stats, ["dbid"], by="record_id")


def check_backup_policy(
    catalog: DataFrame, grace_days: int, archive_limit_pct: int
) -> DataFrame:
    """Run four policy checks per database, returning the ``observed`` value and outcome (pass, fail or unknown)."""
    configured_days = F.expr("IF(uses_catalog, recovery_window_days, keep_time_days)")
    is_tracking_enabled = F.expr(
        "CASE change_tracking WHEN 'ENABLED' THEN true WHEN 'DISABLED' THEN false END"
    )
    archive_usage = F.col("archive_pct_used")
    checks = {
        "retention": (configured_days, configured_days >= _target_days(grace_days)),
        "filespaces": (_filespace_count(), _filespace_count() == 1),
        "change_tracking": (F.lit(None).cast("int"), is_tracking_enabled),
        "archive_usage": (archive_usage, archive_usage < archive_limit_pct),
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            observed.alias("observed"),
            passes.alias("passes"),
        )
        for name, (observed, passes) in checks.items()
    ]
    outcome_expr = "CASE WHEN passes THEN 'pass' WHEN NOT passes THEN 'fail' ELSE 'unknown' END AS outcome"
    return catalog.select("dbid", F.inline(F.array(results))).selectExpr(
        "dbid", "check_name", "observed", outcome_expr
    )


def compute_cleanup_return_codes(
    backup_files: DataFrame, catalog: DataFrame, as_of: datetime, grace_days: int
) -> DataFrame:
    """Compute the post-cleanup return code for each database with a retention period; 0 means success."""
    overdue_counts = (
        _get_server_pieces(backup_files, catalog, as_of, grace_days)
        .where("is_overdue")
        .groupBy("dbid")
        .count()
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {code}" for code, condition in _RETURN_CODES.items()
    )
    return (
        lookup_join(
            catalog.where("retention_days IS NOT NULL"),
            overdue_counts,
            ["dbid"],
            "left",
        )
        .withColumns(
            {
                "overdue_pieces": F.coalesce("count", F.lit(0)),
                "filespace_count": _filespace_count(),
                "target_days": _target_days(grace_days),
            }
        )
        .selectExpr(
            "dbid",
            "overdue_pieces",
            "filespace_count",
            f"CASE {when_clauses} ELSE 0 END AS return_code",
        )
    )


def compute_archived_log_purge_bounds(
    backup_files: DataFrame, catalog: DataFrame, retain_count: int
) -> DataFrame:
    """Compute the highest purgeable sequence per thread, retaining the last ``retain_count`` applied logs.

    Sequences restart with each incarnation (``resetlogs_time``), so only the current one is considered.
    """
    last_applied = (
        backup_files.where("file_kind = 'archived_log' AND applied = 'YES'")
        .dropna(subset=["log_thread", "log_sequence"])
        .groupBy("dbid", "resetlogs_time", "log_thread")
        .agg(F.max("log_sequence").alias("last_applied"))
    )
    incarnation_key = ["dbid", "resetlogs_time"]
    return lookup_join(
        last_applied, catalog.select(incarnation_key), incarnation_key
    ).select(
        "dbid",
        "log_thread",
        "last_applied",
        (F.col("last_applied") - retain_count).alias("until_sequence"),
    )


def find_archived_log_gaps(backup_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the missing sequence ranges between each thread's archived logs in the current incarnation."""
    incarnation_key = ["dbid", "resetlogs_time"]
    logs = backup_files.where("file_kind = 'archived_log'").select(
        *incarnation_key, "log_thread", "log_sequence"
    )
    sequences = lookup_join(
        logs.dropna().distinct(), catalog.select(incarnation_key), incarnation_key
    )
    return (
        with_previous_non_null(
            sequences, ["dbid", "log_thread"], "log_sequence", ["log_sequence"]
        )
        .where("log_sequence - prev_log_sequence > 1")
        .selectExpr(
            "dbid",
            "log_thread",
            "prev_log_sequence + 1 AS first_missing",
            "log_sequence - 1 AS last_missing",
            "log_sequence - prev_log_sequence - 1 AS missing_count",
        )
    )


def select_restore_pieces(backup_files: DataFrame, as_of: datetime) -> DataFrame:
    """Select the pieces needed to restore each database to the latest point covered by backups finished by ``as_of``.

    These are the latest full backup (``base``), plus the ``incremental`` backups and ``logs`` pieces completed
    since it started. Full and incremental backups are selected by session and require every piece to be finished;
    log pieces are selected individually. A database without a finished full backup returns no rows.
    """
    finished_by_cutoff = F.col("stop_time") <= timestamp_lit(as_of)
    base_sessions = top_n_per_group(
        _get_finished_full_backups(backup_files).where(finished_by_cutoff),
        ["dbid"],
        _latest_first_order(),
        1,
    )
    base_times = base_sessions.selectExpr("dbid", "start_time AS base_time")

    def filter_since_base(backups: DataFrame) -> DataFrame:
        return lookup_join(
            backups.where(finished_by_cutoff),
            base_times,
            ["dbid"],
            "left_semi",
            condition="stop_time >= base_time",
        )

    pieces = filter_backup_pieces(backup_files).withColumn(
        "piece_role", F.expr(_RESTORE_ROLE_EXPR)
    )
    incremental_sessions = filter_since_base(
        aggregate_session_times(pieces.where("piece_role = 'incremental'")).where(
            "is_finished"
        )
    )
    sessions = base_sessions.selectExpr(*SESSION_KEY, "'base' AS piece_role").union(
        incremental_sessions.selectExpr(*SESSION_KEY, "'incremental'")
    )
    log_pieces = filter_since_base(
        pieces.where("piece_role = 'logs'").withColumn(
            "stop_time", F.col("completion_time")
        )
    )
    restore_pieces = lookup_join(pieces, sessions, sessions.columns, "left_semi").union(
        log_pieces.drop("stop_time")
    )
    return restore_pieces.select(
        "record_id",
        "dbid",
        "piece_role",
        "piece_path",
        "completion_time",
        "output_bytes",
    ).distinct()


def _deduplicate_pieces(pieces: DataFrame, *string_columns: str) -> DataFrame:
    """Deduplicate pieces. Adding string columns used downstream to the key lets Spark hash rather than sort."""
    return pieces.dropDuplicates(["record_id", *string_columns])


def _get_finished_full_backups(backup_files: DataFrame) -> DataFrame:
    return aggregate_session_times(
        filter_backup_pieces(backup_files).where(_IS_FULL)
    ).where("is_finished")


def _latest_first_order() -> list[Column | str]:
    return [F.desc("start_time"), "session_recid", "session_stamp"]


def _filter_pieces_before_anchor(
    backup_files: DataFrame, anchors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return pieces completed before their database's ``anchor_time``, unless ``keep_until`` is after ``as_of``."""
    eligible_pieces = filter_backup_pieces(backup_files).where(
        F.isnull("keep_until") | (F.col("keep_until") <= timestamp_lit(as_of))
    )
    pieces = eligible_pieces.select(
        "record_id", "dbid", "piece_path", "completion_time"
    ).distinct()
    return salted_lookup_join(
        pieces,
        anchors,
        ["dbid"],
        by="record_id",
        condition="completion_time < anchor_time",
    )


def _get_server_pieces(
    backup_files: DataFrame, catalog: DataFrame, as_of: datetime, grace_days: int
) -> DataFrame:
    """Return the distinct pieces on the backup server for cataloged databases, with an ``is_overdue`` flag."""
    pieces = filter_backup_pieces(backup_files).where("media_kind = 'API'")
    pieces = pieces.select(
        "record_id", "dbid", "piece_path", "completion_time"
    ).distinct()
    retention_targets = catalog.select(
        "dbid", _target_days(grace_days).alias("target_days")
    )
    is_overdue = _age("completion_time", as_of) > _days_to_micros("target_days")
    return salted_lookup_join(
        pieces, retention_targets, ["dbid"], by="record_id"
    ).withColumn("is_overdue", is_overdue)


def _target_days(grace_days: int) -> Column:
    return F.expr("bigint(retention_days)") + grace_days


def _filespace_count() -> Column:
    def is_backup_filespace(filespace: Column) -> Column:
        return any_of(
            filespace["filespace_type"].contains(filespace_type)
            for filespace_type in BACKUP_FILESPACE_TYPES
        )

    return F.coalesce(
        F.array_size(F.filter("filespaces", is_backup_filespace)), F.lit(0)
    )


def _age(time_column: str, as_of: datetime) -> Column:
    return micros_between(time_column, timestamp_lit(as_of))


def _days_to_micros(days_column: str) -> Column:
    """Convert days to microseconds, using a decimal so that an effectively unlimited retention cannot overflow."""
    return F.expr(f"CAST({days_column} AS DECIMAL(20, 0)) * {timedelta_to_micros(DAY)}")
