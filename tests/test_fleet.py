"""Tests for edge cases and output files of the catalog and backup reports."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from fleetlens.functions.numbers import MIB
from fleetlens.plans import backups, fleet
from fleetlens.plans.defaults import AS_OF
from tests.data import read_output_csv, read_output_lines


def make_tablespace_sizes(**bytes_by_tablespace: int) -> list[dict]:
    return [
        {"tablespace_name": name, "size_bytes": size}
        for name, size in bytes_by_tablespace.items()
    ]


def piece(record_id: int, days_ago: float, backup_type: str = "D", **overrides) -> dict:
    """Build the record for a single-piece backup session lasting one hour."""
    start = AS_OF - timedelta(days=days_ago)
    session = {
        "session_recid": record_id,
        "session_stamp": 1,
        "backup_type": backup_type,
    }
    times = {"start_time": start, "completion_time": start + timedelta(hours=1)}
    return (
        {"record_id": record_id, "dbid": 1, "file_kind": "piece"}
        | session
        | times
        | overrides
    )


def archived_log(
    sequence: int, applied: str = "YES", resetlogs_time: datetime = AS_OF
) -> dict:
    log_fields = {
        "log_thread": 2,
        "log_sequence": sequence,
        "applied": applied,
        "resetlogs_time": resetlogs_time,
    }
    return {"record_id": sequence, "dbid": 1, "file_kind": "archived_log"} | log_fields


def test_tablespace_without_free_extents_is_full_and_threshold_is_exclusive(
    spark, data_folder, out
):
    database = {
        "dbid": 1,
        "db_name": "DB",
        "data_files": make_tablespace_sizes(A=100, B=100, C=100),
        "free_space": make_tablespace_sizes(A=15, B=14),
    }
    folder = data_folder(db_catalog=[database])
    alerts = fleet.tablespace_usage_alerts(spark, folder, output_dir=out)
    assert {row.tablespace_name: row.percent_used for row in alerts.collect()} == {
        "B": 86,
        "C": 100,
    }

    fleet.tablespace_usage_alerts(spark, folder, threshold=90, output_dir=out)
    assert read_output_csv(f"{out}/csv") == [
        alerts.columns,
        ["1", "C", "DB", "", "100", "0", "100.0"],
    ]


def test_headroom_rounds_used_space_down_to_whole_mib(spark, data_folder):
    database = {
        "dbid": 1,
        "db_name": "DB",
        "data_files": make_tablespace_sizes(A=10 * MIB),
        "segments": make_tablespace_sizes(A=MIB * 5 // 2, B=MIB),
    }
    assert fleet.tablespace_headroom(
        spark, data_folder(db_catalog=[database])
    ).collect() == [(1, "A", 10, 2.5, 8)]


def test_inventory_export_is_ordered_by_line_number(spark, sample_dir, settings, out):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    inventory = fleet.inventory_export(spark, sample_dir, output_dir=out)
    assert read_output_lines(f"{out}/lines") == [
        row.line for row in inventory.orderBy("line_no").collect()
    ]


def test_business_hours_use_minute_granularity(spark, data_folder):
    start_times = [
        datetime(2024, 1, 6, *hms)
        for hms in ((7, 0, 59), (7, 1, 0), (21, 0, 59), (21, 1, 0))
    ]
    pieces = [
        piece(i, 0, start_time=start, backup_mode="OFFLINE")
        for i, start in enumerate(start_times)
    ]
    sessions = backups.offline_backups_in_business_hours(
        spark, data_folder(backup_files=pieces)
    )
    assert sorted(row.started_at for row in sessions.collect()) == start_times[1:3]


def test_identifies_obsolete_backups_and_pieces_required_for_restore(
    spark, data_folder, out
):
    pieces = [
        piece(1, 40, keep_until=AS_OF + timedelta(days=1)),
        piece(2, 30),
        piece(3, 25, "L"),
        piece(4, 20),
        piece(5, 10, "I", incremental_level=0),
        piece(6, 5, "I", incremental_level=1),
        piece(7, 4, "L"),
        piece(8, 1, completion_time=None),
    ]
    folder = data_folder(
        backup_files=pieces,
        db_catalog=[{"dbid": 1, "db_name": "DB", "retention_days": 15}],
    )

    def collect_ids(df) -> set[int]:
        return {row.record_id for row in df.collect()}

    assert collect_ids(
        backups.obsolete_backups_by_window(spark, folder, output_dir=out)
    ) == {2, 3}
    assert collect_ids(spark.read.parquet(f"{out}/table")) == {2, 3}
    obsolete_by_redundancy = [
        collect_ids(backups.obsolete_backups_by_redundancy(spark, folder, redundancy=n))
        for n in (1, 2, 3, 5)
    ]
    assert obsolete_by_redundancy == [{2, 3, 4}, {2, 3}, set(), set()]

    plan = backups.backup_restore_plan(spark, folder)
    assert {row.record_id: row.piece_role for row in plan.collect()} == {
        5: "base",
        6: "incremental",
        7: "logs",
    }
    assert collect_ids(
        backups.backup_restore_plan(spark, folder, as_of=AS_OF - timedelta(days=22))
    ) == {2, 3}


def test_restore_uses_only_complete_incremental_sessions_even_with_null_type(
    spark, data_folder
):
    pieces = [
        piece(1, 10),
        piece(2, 8, "I", incremental_level=1),
        piece(3, 8, "I", incremental_level=1, session_recid=2, completion_time=None),
        piece(4, 6, None, incremental_level=1),
        piece(5, 5, None),
    ]
    plan = backups.backup_restore_plan(spark, data_folder(backup_files=pieces * 2))
    assert sorted((row.record_id, row.piece_role) for row in plan.collect()) == [
        (1, "base"),
        (4, "incremental"),
    ]


def test_recovery_stops_at_first_sequence_gap_in_any_thread(spark, data_folder):
    def make_log_range(
        record_id: int, thread: int, first_seq: int, last_seq: int, **overrides
    ) -> dict:
        """Build a log range record in which sequence n starts n days after January 1."""
        times = {
            "first_time": datetime(2024, 1, 1 + first_seq),
            "next_time": datetime(2024, 1, 2 + last_seq),
        }
        log_fields = {
            "log_thread": thread,
            "first_sequence": first_seq,
            "last_sequence": last_seq,
            "resetlogs_time": AS_OF,
        }
        return {"record_id": record_id} | log_fields | times | overrides

    base_pieces = [
        piece(1, 30),
        piece(2, 24),
        piece(3, 20),
        piece(4, 20, completion_time=None),
    ]
    log_pieces = [
        piece(11, 1, "L"),
        piece(12, 1, None),
        piece(13, 1, "L"),
        piece(14, 1, "L", completion_time=None),
    ]
    ranges = [
        make_log_range(11, 1, 0, 3),
        make_log_range(12, 1, 4, 5),
        make_log_range(13, 1, 7, 20),
        make_log_range(14, 1, 6, 6),
        make_log_range(11, 2, 0, 14),
    ]
    ranges.append(make_log_range(12, 2, 15, 25, resetlogs_time=datetime(2020, 1, 1)))
    catalog = [{"dbid": 1, "db_name": "DB", "resetlogs_time": AS_OF}]
    folder = data_folder(
        backup_files=base_pieces + log_pieces,
        backup_piece_logs=ranges * 2,
        db_catalog=catalog,
    )
    assert {
        row.session_recid: row[-3:]
        for row in backups.backup_recovery_reach(spark, folder).collect()
    } == {
        1: (datetime(2024, 1, 7), 1, 6),
        2: (None, None, None),
        3: (datetime(2024, 1, 16), 2, 15),
    }


def test_archived_logs_from_previous_incarnation_are_ignored(spark, data_folder, out):
    logs = [
        archived_log(120),
        archived_log(125, "NO"),
        archived_log(900, resetlogs_time=datetime(2020, 1, 1)),
    ]
    folder = data_folder(
        backup_files=logs,
        db_catalog=[{"dbid": 1, "db_name": "DB", "resetlogs_time": AS_OF}],
    )
    assert backups.archivelog_purge_bounds(spark, folder, output_dir=out).collect() == [
        (1, 2, 120, 70)
    ]
    assert read_output_lines(f"{out}/commands") == [
        "1\tdelete noprompt archivelog until sequence 70 thread 2;"
    ]
    assert backups.archivelog_sequence_gaps(spark, folder).collect() == [
        (1, 2, 121, 124, 4)
    ]


def test_job_does_not_overwrite_unrelated_files(spark, sample_dir, tmp_path):
    notes = tmp_path / "csv" / "notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep me")
    with pytest.raises(ValueError, match="not the result of an earlier run"):
        fleet.tablespace_usage_alerts(spark, sample_dir, output_dir=str(tmp_path))
    assert notes.read_text() == "keep me"


def test_overdue_backups_output_is_sorted_by_dbid(spark, sample_dir, settings, out):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    overdue = backups.overdue_backups(spark, sample_dir, output_dir=out)
    assert pq.read_table(f"{out}/table")["dbid"].to_pylist() == sorted(
        row.dbid for row in overdue.collect()
    )
