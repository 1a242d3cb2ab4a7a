"""Tests for retention edge cases, including that purges never modify their source data."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens.functions.numbers import MIB
from fleetlens.operators.retention import (
    FileRule,
    without_expired_snapshots,
    without_snapshot_ranges,
)
from fleetlens.plans import retention
from fleetlens.plans.defaults import AS_OF
from fleetlens.sources.tables import FleetTables
from tests.compare import assert_same_rows
from tests.data import START, make_counter, make_host_file, read_rows, snapshot
from tests.plans import get_physical_plan


def test_audit_rows_expire_on_either_timestamp_but_not_on_null(spark, data_folder, out):
    cutoff = AS_OF - timedelta(days=5)
    timestamps = [
        (cutoff - timedelta(microseconds=1), None),
        (AS_OF, datetime(2020, 1, 1)),
        (None, None),
        (cutoff, AS_OF),
    ]
    rows = [
        {"audit_id": i, "dbid": 1, "legacy_time": legacy_ts, "event_time": event_ts}
        for i, (legacy_ts, event_ts) in enumerate(timestamps)
    ]
    input_dir = data_folder(audit_records=rows * 2)
    for _ in range(2):
        retention.purge_audit_trails(spark, input_dir, days=5, output_dir=out)
    assert sorted(
        row["audit_id"] for row in read_rows(f"{out}/survivors", "audit_records")
    ) == [2, 2, 3, 3]
    assert len(read_rows(input_dir, "audit_records")) == 8


def test_purge_is_idempotent_and_rejects_overwriting_source(spark, awkward_dir, out):
    first_run = retention.snapshot_retention(
        spark, awkward_dir, output_dir=out
    ).collect()
    with pytest.raises(ValueError, match="replace the input"):
        retention.snapshot_retention(spark, f"file:{out}/./survivors/", output_dir=out)

    second_run = retention.snapshot_retention(spark, f"{out}/survivors").collect()
    assert_same_rows(
        second_run,
        [
            (table, dbid, retained, 0, retained)
            for table, dbid, _, _, retained in first_run
            if retained
        ],
    )


def test_range_purge_has_inclusive_bounds_and_removes_orphaned_facts(
    spark, data_folder, out
):
    input_dir = data_folder(
        db_snapshots=[*[snapshot(i) for i in range(1, 8)], snapshot(2, dbid=2)],
        counters=[
            make_counter(i, "sysstat", "redo size", 0, instance_number=9)
            for i in (1, 2, 2)
        ],
        io_counters=[],
        sql_stats=[],
    )
    requests_df = spark.createDataFrame(
        [(1, 2, 3), (1, 3, 4), (1, 6, 6)], "dbid int, low_snap int, high_snap int"
    )
    counts_df = retention.purge_snapshot_ranges(
        spark, input_dir, requests=requests_df, output_dir=out
    )
    assert_same_rows(
        counts_df.collect(),
        [
            ("db_snapshots", 1, 2, 6, 7, 4, 3),
            ("db_snapshots", 2, None, None, 1, 0, 1),
            ("counters", 1, 2, 6, 3, 2, 1),
        ],
    )
    retained_rows = read_rows(f"{out}/survivors", "db_snapshots")
    assert sorted((row["dbid"], row["snap_id"]) for row in retained_rows) == [
        (1, 1),
        (1, 5),
        (1, 7),
        (2, 2),
    ]


def test_audit_table_is_truncated_only_below_free_space_threshold(spark, data_folder):
    def make_database(dbid: int, tablespace: str, free_mib: int) -> dict:
        files = [{"tablespace_name": tablespace, "size_bytes": free_mib * MIB}]
        return {
            "dbid": dbid,
            "db_name": "DB",
            "audit_trail": "DB",
            "audit_tablespace": tablespace,
            "data_files": files,
        }

    input_dir = data_folder(
        db_catalog=[
            make_database(1, "SYSAUX", 49),
            make_database(2, "SYSAUX", 50),
            make_database(3, "AUDIT", 50),
        ]
    )
    actions = [
        row.planned_action
        for row in sorted(retention.audit_purge_plan(spark, input_dir).collect())
    ]
    assert actions == ["truncate", "delete_policy_1", "delete_policy_2"]


def test_rule_applies_only_when_age_in_whole_days_exceeds_limit(spark, data_folder):
    files = [
        make_host_file(f"/trace/{age}.trc", mtime=AS_OF - timedelta(days=age))
        for age in (-0.5, 15.9, 16)
    ]
    plan_df = retention.file_retention_plan(spark, data_folder(host_files=files))
    assert sorted(row[1:] for row in plan_df.collect()) == [
        (-1, None, "keep"),
        (15, None, "keep"),
        (16, 4, "delete"),
    ]


def test_custom_rules_on_directory_leave_files_untouched(spark, tmp_path):
    expired_file = tmp_path / "dumps" / "core_1"
    expired_file.parent.mkdir()
    expired_file.write_text("12345")
    os.utime(expired_file, (0, datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp()))
    rules = [
        FileRule(9, "*", "*", 0),
        FileRule(2, "dump*", "core_*", 29, "compress"),
        FileRule(1, "logs", "*", 0),
    ]

    plan_df = retention.file_retention_plan(spark, str(tmp_path), rules=rules)
    assert [row[1:] for row in plan_df.collect()] == [(30, 2, "compress")]
    counts_df = retention.file_retention_counts(spark, str(tmp_path), rules=rules)
    assert "content" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df.collect(), [(1, 0, 0, 0), (2, 1, 0, 5), (9, 1, 0, 5)])
    assert expired_file.exists()


def test_rejects_duplicate_rule_ids(spark, sample_dir):
    with pytest.raises(ValueError, match="own id"):
        retention.file_retention_counts(
            spark,
            sample_dir,
            rules=[FileRule(1, "a", "*", 1), FileRule(1, "b", "*", 1)],
        )


def test_archivelog_backup_jobs_retain_ten_times_as_many_logs(spark, data_folder):
    logs = [
        make_host_file(
            f"/rman_backup.DB.{job}.{i}.log", mtime=AS_OF - timedelta(hours=i)
        )
        for job in ("backup_full", "backup_archivelog")
        for i in range(25)
    ]
    retained_df = retention.backup_log_rotation(
        spark, data_folder(host_files=logs), keep=2
    ).where("planned_action = 'keep'")
    assert {row.file_path for row in retained_df.collect()} == {
        log["file_path"] for log in logs[:2] + logs[25:45]
    }


@pytest.mark.parametrize("most_ranges", [0, 100])
def test_purges_shuffle_facts_only_when_ranges_exceed_broadcast_limit(
    spark, data_folder, settings, monkeypatch, most_ranges
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        "fleetlens.operators.retention.MOST_RANGES_TO_BROADCAST", most_ranges
    )
    input_dir = data_folder(
        db_snapshots=[snapshot(i) for i in range(-3, 200) if i != 70],
        counters=[make_counter(i, "sysstat", "a", 0) for i in range(-3, 200)],
    )
    tables = {
        name: FleetTables(spark, input_dir)[name]
        for name in ("db_snapshots", "counters")
    }
    ranges = [
        (1, -(2**62), 69),
        (1, 71, 72),
        (1, 72, 149),
        (1, 199, 150),
        (1, None, 170),
    ]
    requests_df = spark.createDataFrame(
        ranges, "dbid bigint, low_snap bigint, high_snap bigint"
    )
    unexpired_tables = without_expired_snapshots(tables, START + timedelta(hours=150))
    for retained_df in (
        unexpired_tables["counters"],
        without_snapshot_ranges(tables, requests_df)["counters"],
    ):
        assert sorted(row.snap_id for row in retained_df.collect()) == [
            70,
            *range(150, 200),
        ]
        assert ("hashpartitioning" in get_physical_plan(retained_df)) == (
            most_ranges == 0
        )
