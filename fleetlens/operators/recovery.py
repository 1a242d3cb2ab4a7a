"""Compute backup coverage of archived logs and how far each backup can be rolled forward."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.backups import (
    SESSION_KEY,
    compute_archived_log_purge_bounds,
    filter_backup_pieces,
    aggregate_session_times,
)
from fleetlens.primitives.intervals import with_covering_ranges
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.series import merge_ranges

_THREAD_KEY = ("dbid", "log_thread")


def compute_recovery_limits(
    backup_files: DataFrame, piece_logs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the latest recovery point and the first missing log for each finished data file backup.

    Every thread needs a contiguous log chain covering the backup's start time. If several qualify, the chain with
    the highest sequence numbers is used. Recovery stops at the earliest end of those chains, with ties broken by
    the lowest thread number. All three result columns are null if the database has no recorded logs or any thread
    has no such chain.
    """
    pieces = filter_backup_pieces(backup_files)
    log_piece_ids = piece_logs.select("record_id").distinct()
    data_pieces = lookup_join(
        pieces.where("backup_type IS DISTINCT FROM 'L'"),
        log_piece_ids,
        ["record_id"],
        "left_anti",
    )
    backups = (
        aggregate_session_times(data_pieces)
        .where("is_finished")
        .select(*SESSION_KEY, "start_time")
    )
    chains = build_log_chains(pieces, piece_logs, catalog)
    thread_counts = chains.groupBy("dbid").agg(
        F.count_distinct("log_thread").alias("thread_count")
    )

    stop_points = (
        _join_chains_at_backup_start(backups, chains)
        .groupBy(*SESSION_KEY, "log_thread")
        .agg(
            F.max("last_sequence").alias("last_sequence"),
            F.max_by("next_time", "last_sequence").alias("next_time"),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("thread_count"),
            F.expr("min(struct(next_time, log_thread, last_sequence)) AS stop"),
        )
    )
    valid_stop_points = lookup_join(
        stop_points, thread_counts, ["dbid", "thread_count"], "left_semi"
    )
    return backups.join(valid_stop_points, list(SESSION_KEY), "left").selectExpr(
        *backups.columns,
        "stop.next_time AS recoverable_until",
        "stop.log_thread AS stop_thread",
        "stop.last_sequence + 1 AS missing_sequence",
    )


def compute_log_coverage(
    backup_files: DataFrame,
    piece_logs: DataFrame,
    catalog: DataFrame,
    retention_count: int,
) -> DataFrame:
    """Count the completed backup pieces containing each archived log of the current incarnation.

    ``first_saved_at`` is the earliest completion time of those pieces. A log with no backup is flagged as
    ``lost_if_purged`` if a purge that retains the last ``retention_count`` applied logs would delete it.
    """
    incarnation_key = ["dbid", "resetlogs_time"]
    incarnation_thread_key = [*incarnation_key, "log_thread"]
    logs = backup_files.where("file_kind = 'archived_log'").select(
        "record_id", *incarnation_thread_key, "log_sequence"
    )
    current_logs = lookup_join(
        logs.dropna().distinct(),
        catalog.select(incarnation_key),
        incarnation_key,
        "left_semi",
    )
    completed_pieces = filter_backup_pieces(backup_files).selectExpr(
        "record_id", "dbid", "completion_time AS first_saved_at"
    )
    ranges = piece_logs.drop("first_time", "next_time").dropna().distinct()
    backed_up_ranges = lookup_join(
        ranges, completed_pieces.dropna().distinct(), ["record_id"]
    )
    bound_cols = "first_sequence", "last_sequence"
    coverage = with_covering_ranges(
        current_logs,
        backed_up_ranges,
        incarnation_thread_key,
        "log_sequence",
        *bound_cols,
        least_of="first_saved_at",
    )
    return lookup_join(
        coverage,
        compute_archived_log_purge_bounds(backup_files, catalog, retention_count),
        _THREAD_KEY,
        "left",
    ).selectExpr(
        "record_id",
        *_THREAD_KEY,
        "log_sequence",
        "covering_count AS copy_count",
        "first_saved_at",
        "(covering_count = 0 AND log_sequence <= until_sequence) IS TRUE AS lost_if_purged",
    )


def build_log_chains(
    pieces: DataFrame, piece_logs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Merge the log sequence ranges of completed pieces into contiguous chains per thread of the current incarnation."""
    incarnation_key = ["dbid", "resetlogs_time"]
    completed_pieces = (
        pieces.where("completion_time IS NOT NULL")
        .select("record_id", "dbid")
        .distinct()
    )
    ranges = lookup_join(
        piece_logs.dropna().where("first_sequence <= last_sequence").distinct(),
        completed_pieces,
        ["record_id"],
    )
    current_ranges = lookup_join(
        ranges, catalog.select(incarnation_key), incarnation_key, "left_semi"
    )
    return merge_ranges(
        current_ranges,
        _THREAD_KEY,
        "first_sequence",
        "last_sequence",
        first_time=F.min,
        next_time=F.max,
    )


def _join_chains_at_backup_start(backups: DataFrame, chains: DataFrame) -> DataFrame:
    """Join each backup to the chains that cover its start time.

    Chains are exploded by day within the backups' date range, so the range join can run as an equi-join.
    """
    backups_with_day = backups.withColumn("day", F.to_date("start_time"))
    date_ranges = backups_with_day.groupBy("dbid").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    chains_by_day = (
        lookup_join(chains, date_ranges, ["dbid"])
        .withColumn("first_day", F.expr("greatest(first_day, date(first_time))"))
        .withColumn("last_day", F.expr("least(last_day, date(next_time))"))
        .withColumn(
            "day",
            F.expr(
                "explode(IF(first_day <= last_day, sequence(first_day, last_day), NULL))"
            ),
        )
    )
    return lookup_join(
        backups_with_day,
        chains_by_day,
        ["dbid", "day"],
        condition="first_time <= start_time AND start_time < next_time",
    )
