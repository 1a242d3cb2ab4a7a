"""Retention policies for audit rows, snapshots and their facts, and files on the hosts.

These functions return the retained rows or an action plan. None of them deletes anything.
"""

import csv
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import file_name, folder_name, matches_glob, is_full_match
from fleetlens.functions.times import (
    DAY,
    timestamp_lit,
    micros_between,
    timedelta_to_micros,
)
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import with_group_row_number
from fleetlens.primitives.series import BLOCK_SIZE
from fleetlens.sources.files import filter_by_file_name
from fleetlens.sources.schemas import INSTANCE_KEY
from fleetlens.storage import materialize

# A broadcast hash table of this many snapshot id ranges takes about 100 MB.
MOST_RANGES_TO_BROADCAST = 1_000_000
_NUM_SALT_BUCKETS = 64

# Archive log backups run far more often than other jobs, so their log retention count is multiplied.
_ARCHIVELOG_JOB = "backup_archivelog"
_ARCHIVELOG_MULTIPLE = 10


class FileRule(NamedTuple):
    """A rule that applies ``action`` to files in ``folder`` matching ``pattern`` and older than ``days`` whole days."""

    rule_id: int
    folder: str
    pattern: str
    days: int
    action: str = "delete"


# The fleet's standard file retention policy.
STANDARD_FILE_RULES = (
    FileRule(1, "logs", "*Purge_DIAG*", 65),
    FileRule(2, "logs", "*Show_PB*", 35),
    FileRule(3, "logs", "locked_sessions*", 35),
    FileRule(4, "trace", "*.trc", 15),
    FileRule(5, "trace", "*.trm", 15),
    FileRule(6, "audit", "*.aud", 15),
    FileRule(7, "trace", "*.aud", 30),
    FileRule(8, "cdump", "*", 30),
    FileRule(9, "housekeeping", "*.log", 7),
    FileRule(10, "listener", "*.log", 60),
    FileRule(11, "tsm", "tsm_archive.*.log.gz", 31),
    FileRule(12, "tsm", "tsm_archive.*.log", 15, "compress"),
)


def load_file_rules(path: str) -> list[FileRule]:
    """Read retention rules from a local CSV file with the header ``rule_id,folder,pattern,days,action``."""
    with open(path, newline="", encoding="utf-8") as policy_file:
        return [
            FileRule(
                int(row["rule_id"]),
                row["folder"],
                row["pattern"],
                int(row["days"]),
                row["action"],
            )
            for row in csv.DictReader(policy_file)
        ]


def filter_retained_audit_rows(
    audit_records: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Return the rows with neither timestamp before the cutoff. A null timestamp never expires a row."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    earliest_time = F.least("legacy_time", "event_time")
    return audit_records.where(
        earliest_time.isNull()
        | (earliest_time >= timestamp_lit(as_of - timedelta(days=days)))
    )


def without_expired_snapshots(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> dict[str, DataFrame]:
    """Filter snapshots that ended before ``cutoff`` out of ``db_snapshots`` and its fact tables.

    Facts with no matching snapshot are retained because their age is unknown. Expired ids are merged into
    contiguous ranges, typically about one per instance regardless of the length of its history.
    """
    snapshots = tables["db_snapshots"]
    is_expired = F.col("end_interval_time") < timestamp_lit(cutoff)
    sorted_ids = F.sort_array(F.collect_set("snap_id")).alias("ids")
    blocks = (
        snapshots.where(is_expired)
        .groupBy(*INSTANCE_KEY, F.expr(f"snap_id div {BLOCK_SIZE}"))
        .agg(sorted_ids)
    )
    range_starts, range_ends = (
        f"filter(ids, (id, n) -> get(ids, n {offset}) IS DISTINCT FROM id {offset})"
        for offset in ("- 1", "+ 1")
    )
    ranges = blocks.selectExpr(
        *INSTANCE_KEY,
        f"inline(arrays_zip({range_starts}, {range_ends})) AS (low_snap, high_snap)",
    )
    fact_tables = {name: df for name, df in tables.items() if df is not snapshots}
    return {
        "db_snapshots": snapshots.where(~is_expired),
        **_exclude_snapshot_ranges(fact_tables, ranges, INSTANCE_KEY),
    }


def without_snapshot_ranges(
    tables: Mapping[str, DataFrame], requests: DataFrame
) -> dict[str, DataFrame]:
    """Filter out the rows that fall in any requested range ``(dbid, low_snap, high_snap)``, bounds inclusive."""
    ranges = (
        requests.select("dbid", "low_snap", "high_snap")
        .where("low_snap <= high_snap")
        .distinct()
    )
    return _exclude_snapshot_ranges(tables, ranges, ["dbid"])


def compute_purge_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the original, removed and remaining rows per table and database."""
    tagged_dfs = [
        df.selectExpr(
            f"'{name}' AS table_name", "dbid", f"{is_retained} AS is_survivor"
        )
        for is_retained, tables in ((False, before), (True, after))
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name", "dbid")
        .agg(
            F.expr("count_if(NOT is_survivor) AS rows_before"),
            F.expr("count_if(is_survivor) AS rows_after"),
        )
        .selectExpr(
            "table_name",
            "dbid",
            "rows_before",
            "rows_before - rows_after AS rows_removed",
            "rows_after",
        )
    )


def plan_file_actions(
    files: DataFrame, rules: Sequence[FileRule], as_of: datetime
) -> DataFrame:
    """Return each file's age, the lowest applicable rule id, and that rule's action (``keep`` if none applies).

    The rules are compiled into a single expression, which avoids joining or shuffling the file listing.
    """
    action = F.coalesce(
        *[F.when(F.col("rule_id") == rule.rule_id, rule.action) for rule in rules],
        F.lit("keep"),
    )
    return _apply_file_rules(files, rules, as_of).select(
        "file_path", "age_days", "rule_id", action.alias("planned_action")
    )


def count_files_by_rule(
    files: DataFrame, rules: Sequence[FileRule], as_of: datetime
) -> DataFrame:
    """Return, per rule, the number of matching files, how many are not due under any rule, and the bytes due."""
    matching_rules = F.array(
        *[F.when(_matches_rule(rule), rule.rule_id) for rule in rules]
    )
    matches = _apply_file_rules(files, rules, as_of).select(
        F.isnotnull("rule_id").alias("is_due"),
        "size_bytes",
        F.explode(matching_rules).alias("rule_id"),
    )
    all_rule_ids = files.sparkSession.range(1).select(
        F.explode(F.lit([rule.rule_id for rule in rules]))
    )
    return (
        matches.where("rule_id IS NOT NULL")
        .unionByName(all_rule_ids.toDF("rule_id"), allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            F.count("is_due").alias("files_before"),
            F.expr("count_if(NOT is_due) AS files_after"),
            F.expr("sum(IF(is_due, size_bytes, 0)) AS bytes_due"),
        )
    )


def plan_job_log_rotation(files: DataFrame, keep_count: int) -> DataFrame:
    """Rank backup job logs by age per host, database and job, and mark the newest ``keep_count`` to be kept."""
    name = file_name("file_path")
    logs = (
        filter_by_file_name(files, "rman_backup.*.log")
        .where(is_full_match(name, r"[^.]++(?:\.[^.]++){4}"))
        .withColumn("pieces", F.split(name, r"\."))
        .selectExpr(
            "file_path",
            "host_name",
            "pieces[1] AS db_name",
            "pieces[2] AS job_name",
            "mtime",
        )
    )
    job_key = ["host_name", "db_name", "job_name"]
    limit = F.when(
        F.col("job_name").contains(_ARCHIVELOG_JOB), keep_count * _ARCHIVELOG_MULTIPLE
    ).otherwise(keep_count)
    return with_group_row_number(
        logs, job_key, [F.desc("mtime"), "file_path"], "rank_no"
    ).select(
        "file_path",
        *job_key,
        F.col("rank_no").cast("int"),
        F.when(F.col("rank_no") <= limit, "keep")
        .otherwise("delete")
        .alias("planned_action"),
    )


def _exclude_snapshot_ranges(
    tables: Mapping[str, DataFrame], ranges: DataFrame, key_columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Drop the rows whose ``snap_id`` falls in one of the ``ranges`` with the same ``key_columns``.

    The ranges are counted first and broadcast if there are few enough, which avoids shuffling the tables.
    Otherwise the join is salted by snapshot id to prevent skew from a single large database.
    """
    ranges, in_range = (
        materialize(ranges),
        "snap_id >= low_snap AND snap_id <= high_snap",
    )
    if ranges.count() <= MOST_RANGES_TO_BROADCAST:
        ranges, join_key = F.broadcast(ranges), key_columns
    else:
        salts = f"transform(sequence(low_snap, least(high_snap, low_snap + {_NUM_SALT_BUCKETS - 1})), id -> pmod(id, {_NUM_SALT_BUCKETS}))"
        ranges, join_key = ranges.withColumn("salt", F.explode(F.expr(salts))), [
            *key_columns,
            "salt",
        ]
    salt = F.expr(f"pmod(snap_id, {_NUM_SALT_BUCKETS})")
    return {
        name: lookup_join(
            df.withColumn("salt", salt),
            ranges,
            join_key,
            "left_anti",
            condition=in_range,
        ).drop("salt")
        for name, df in tables.items()
    }


def _apply_file_rules(
    files: DataFrame, rules: Sequence[FileRule], as_of: datetime
) -> DataFrame:
    """Add ``folder``, ``name``, ``age_days`` (rounded down) and the lowest applicable ``rule_id``."""
    if not rules or len({rule.rule_id for rule in rules}) < len(rules):
        raise ValueError(
            "A retention policy needs at least one rule, and each rule its own id."
        )
    micros_per_day = timedelta_to_micros(DAY)
    applicable_rule_ids = [
        F.when(_matches_rule(rule) & (F.col("age_days") > rule.days), rule.rule_id)
        for rule in sorted(rules)
    ]
    return (
        files.withColumns(
            {
                "folder": folder_name("file_path"),
                "name": file_name("file_path"),
                "age": micros_between("mtime", timestamp_lit(as_of)),
            }
        )
        .withColumn(
            "age_days",
            F.expr(f"int((age - pmod(age, {micros_per_day})) div {micros_per_day})"),
        )
        .withColumn("rule_id", F.coalesce(*applicable_rule_ids))
    )


def _matches_rule(rule: FileRule) -> Column:
    return matches_glob(F.col("folder"), rule.folder) & matches_glob(
        F.col("name"), rule.pattern
    )
