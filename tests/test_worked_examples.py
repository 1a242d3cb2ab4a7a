"""Report tests with small synthetic fleets and hand-computed results. Each covers a null or boundary case."""

from datetime import date, datetime, timedelta

from fleetlens.functions.numbers import GIB, MIB
from fleetlens.plans import backups, capacity, cpu, fleet, hosts, statements, workload
from fleetlens.plans.defaults import AS_OF
from tests.compare import assert_same_rows
from tests.data import (
    START,
    make_counter,
    make_cpu_counters,
    make_host_file,
    make_instance_run,
    snapshot,
)

MICROSECOND = timedelta(microseconds=1)
API = {"filespace_type": "API:DB"}
JFS = {"filespace_type": "JFS2"}


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def make_database(dbid: int, **fields) -> dict:
    return {"dbid": dbid, "db_name": "DB"} | fields


def make_statement(
    snap_id: int,
    sql_id: str,
    plan_hash: int,
    executions: int | None,
    elapsed_micros: int | None,
    **fields,
) -> dict:
    key = {
        "dbid": 1,
        "instance_number": 1,
        "snap_id": snap_id,
        "sql_id": sql_id,
        "plan_hash_value": plan_hash,
    }
    return (
        key
        | {"executions_delta": executions, "elapsed_time_delta": elapsed_micros}
        | fields
    )


def make_wait_event(
    snap_id: int, name: str, wait_count: int | None, wait_micros: int | None
) -> dict:
    return make_counter(
        snap_id, "event", name, wait_count, time_waited_micro=wait_micros
    )


def test_first_failing_cleanup_check_determines_return_code(spark, data_folder):
    valid_config = {"retention_days": 15, "keep_time_days": 30, "filespaces": [API]}
    catalog = [
        make_database(1, retention_days=15),
        make_database(2, retention_days=15, keep_time_days=29, uses_catalog=False),
        make_database(3, retention_days=15, uses_catalog=True, recovery_window_days=29),
        make_database(4, retention_days=15, uses_catalog=True),
        make_database(5, **valid_config | {"filespaces": [{"filespace_type": "api:"}]}),
        make_database(6, **valid_config | {"filespaces": [API, JFS]}),
        make_database(7, **valid_config),
        make_database(8),
    ]
    cutoff = AS_OF - timedelta(days=30)
    completion_times = {
        1: cutoff - MICROSECOND,
        2: cutoff - MICROSECOND,
        3: cutoff - MICROSECOND,
        4: cutoff - MICROSECOND,
        6: None,
        7: cutoff,
    }
    backup_pieces = [
        {
            "record_id": dbid,
            "dbid": dbid,
            "file_kind": "piece",
            "media_kind": "API",
            "completion_time": timestamp,
        }
        for dbid, timestamp in completion_times.items()
    ]
    assert_same_rows(
        backups.backup_cleanup_verdict(
            spark, data_folder(db_catalog=catalog, backup_files=backup_pieces * 2)
        ).collect(),
        [
            (1, 1, 0, 28),
            (2, 1, 0, 21),
            (3, 1, 0, 22),
            (4, 1, 0, 26),
            (5, 0, 0, 23),
            (6, 0, 2, 27),
            (7, 0, 1, 0),
        ],
    )


def test_backup_policy_audit_thresholds(spark, data_folder):
    retention_config = {
        "retention_days": 15,
        "recovery_window_days": 30,
        "keep_time_days": 29,
    }
    catalog = [
        make_database(
            1,
            **retention_config,
            uses_catalog=True,
            filespaces=[JFS],
            change_tracking="ENABLED",
            archive_pct_used=69,
        ),
        make_database(
            2,
            **retention_config,
            filespaces=[API, API],
            change_tracking="DISABLED",
            archive_pct_used=70,
        ),
        make_database(3, keep_time_days=99, change_tracking="enabled"),
    ]
    expected = {
        "retention": [(30, "pass"), (29, "fail"), (99, "unknown")],
        "filespaces": [(1, "pass"), (2, "fail"), (0, "fail")],
        "change_tracking": [(None, "pass"), (None, "fail"), (None, "unknown")],
        "archive_usage": [(69, "pass"), (70, "fail"), (None, "unknown")],
    }
    assert_same_rows(
        backups.backup_policy_audit(spark, data_folder(db_catalog=catalog)).collect(),
        [
            (dbid, check, *result)
            for check, results in expected.items()
            for dbid, result in enumerate(results, 1)
        ],
    )


def test_backup_summary_deduplicates_pieces_and_excludes_log_backups(
    spark, data_folder
):
    full_backup = {
        "dbid": 1,
        "file_kind": "piece",
        "session_recid": 5,
        "session_stamp": 6,
        "backup_type": "D",
    }
    backup_pieces = [
        full_backup
        | {
            "record_id": 1,
            "original_input_bytes": GIB,
            "output_bytes": GIB // 8,
            "start_time": hour(0.9),
        },
        full_backup
        | {
            "record_id": 2,
            "original_input_bytes": GIB // 2,
            "completion_time": hour(2.5),
        },
        full_backup
        | {
            "record_id": 3,
            "backup_type": "I",
            "incremental_level": 1,
            "session_recid": None,
        },
        full_backup | {"record_id": 4, "backup_type": "L", "output_bytes": GIB},
        full_backup | {"record_id": 5, "backup_type": None, "output_bytes": GIB},
    ]
    assert_same_rows(
        backups.backup_summary(
            spark, data_folder(backup_files=backup_pieces * 2)
        ).collect(),
        [
            (1, 5, 6, "D", None, 1.5, 0.13, hour(0), hour(2)),
            (1, None, 6, "I", 1, None, None, None, None),
        ],
    )


def test_busiest_snapshots_break_ties_by_key_and_keep_unmatched_instance_runs(
    spark, data_folder
):
    cpu_seconds = {1: [0, 3600, 10800], 2: [0, 7200, 7200]}
    data_dir = data_folder(
        db_snapshots=[snapshot(i, dbid=dbid) for dbid in cpu_seconds for i in range(3)],
        db_instances=[make_instance_run()],
        counters=[
            row
            for dbid, values in cpu_seconds.items()
            for i in range(3)
            for row in make_cpu_counters(i, values[i], dbid=dbid)
        ],
    )
    assert_same_rows(
        capacity.busiest_snapshots(spark, data_dir, limit=3).collect(),
        [
            (1, 1, 1, 2, "host1", "SALES", hour(2), 2.0),
            (2, 2, 1, 1, None, None, hour(1), 2.0),
            (3, 1, 1, 1, "host1", "SALES", hour(1), 1.0),
        ],
    )


def test_corruption_report_preserves_duplicate_block_ranges(spark, data_folder):
    block_range = {"file_no": 4, "block_no": 100, "block_count": None}
    catalog = [
        make_database(
            1,
            backup_blocks=[block_range, None, block_range],
            database_blocks=[block_range],
        ),
        make_database(2),
    ]
    assert_same_rows(
        fleet.corruption_report(spark, data_folder(db_catalog=catalog)).collect(),
        [
            (1, "DB", source, 4, 100, None)
            for source in ("backup", "backup", "database")
        ],
    )


def test_host_cpu_busy_share_handles_zero_and_negative_deltas(spark, data_folder):
    os_stats = {
        "BUSY_TIME": [0, 250, 250, 200],
        "IDLE_TIME": [0, 750, 750, 900],
        "NUM_CPUS": [4, 8, 8, 8],
    }
    counters = [
        make_counter(i, "osstat", name, values[i])
        for name, values in os_stats.items()
        for i in range(4)
    ]
    counters += [row for i in range(4) for row in make_cpu_counters(i, i)]
    data_dir = data_folder(
        db_snapshots=[snapshot(i) for i in range(4)], counters=counters
    )
    assert_same_rows(
        cpu.host_cpu_busy_share(spark, data_dir).collect(),
        [(1, 1, 1, 25.0, 2.0, 0.4), (1, 1, 2, None, None, None)],
    )


def test_host_peaks_break_ties_by_earliest_hour_regardless_of_summation_order(
    spark, data_folder
):
    # Three instances use 0.3, 0.2 and 0.1 vCPUs in the first hour, and 0.1, 0.2 and 0.3 in the second.
    cpu_seconds = {1: [0, 1080, 1440], 2: [0, 720, 1440], 3: [0, 360, 1440]}
    keys = [
        {"dbid": dbid, "instance_number": instance_number}
        for dbid in range(40)
        for instance_number in cpu_seconds
    ]
    data_dir = data_folder(
        db_snapshots=[snapshot(i, **key) for key in keys for i in range(3)],
        db_instances=[
            make_instance_run(**key, host_name=f"host{key['dbid']}") for key in keys
        ],
        counters=[
            row
            for key in keys
            for i in range(3)
            for row in make_cpu_counters(
                i, cpu_seconds[key["instance_number"]][i], **key
            )
        ],
    )
    assert_same_rows(
        capacity.host_vcpu_peaks(spark, data_dir).collect(),
        [(f"host{dbid}", date(2024, 1, 30), hour(0), 0.6, 3) for dbid in range(40)],
    )


def test_io_series_requires_exact_instance_match_and_read_rate(spark, data_folder):
    records = [
        "MART1,T,1,10",
        "MART1,T,1,10",
        "MART2,T,NA,99",
        "STAGE,T,1,NA",
        "STAGE ,T,0,.5",
        "MART1,never,1,1",
    ]
    csv_text = "\n".join(["instance,date,readb_sec,iobytes_sec", *records]).replace(
        ",T,", f",{START},"
    )
    series_df = hosts.io_series_by_instance(
        spark, data_folder(host_files=[make_host_file("/rw_stats_1.csv", csv_text)])
    )
    assert series_df.collect() == [(START, 20.0, None, None, 0.5)]


def test_max_pga_groups_by_instance_name(spark, data_folder):
    def make_pga_counter(snap_id: int, dbid: int, size_bytes: int | None) -> dict:
        return make_counter(
            snap_id, "pgastat", "maximum PGA allocated", size_bytes, dbid=dbid
        )

    data_dir = data_folder(
        db_snapshots=[snapshot(1, dbid=dbid) for dbid in (1, 2, 3, 4)],
        db_instances=[
            make_instance_run(dbid=1),
            make_instance_run(dbid=2),
            make_instance_run(dbid=3, instance_name=None),
        ],
        counters=[
            make_pga_counter(1, 1, MIB),
            make_pga_counter(1, 2, 2 * MIB + MIB // 8),
            make_pga_counter(2, 2, 9 * MIB),
            make_pga_counter(1, 3, None),
            make_pga_counter(1, 4, 9 * MIB),
        ],
    )
    assert_same_rows(
        workload.max_pga(spark, data_dir).collect(), [("SALES", 2.13), (None, None)]
    )


def test_memory_parameters_round_half_up_and_parse_only_digit_strings(
    spark, data_folder
):
    parameters = [
        ("sga_target", "524288"),
        ("sga_target", "524287"),
        ("memory_target", "6G"),
        ("SGA_TARGET", "1"),
    ]
    catalog = [
        make_database(
            1,
            db_settings=[
                {"setting_name": name, "setting_value": value}
                for name, value in parameters
            ],
        )
    ]
    assert_same_rows(
        fleet.memory_parameters(spark, data_folder(db_catalog=catalog)).collect(),
        [
            (1, "DB", "sga_target", 1),
            (1, "DB", "sga_target", 0),
            (1, "DB", "memory_target", None),
        ],
    )


def test_plan_exactly_twice_as_slow_is_a_regression(spark, data_folder):
    rows = [
        make_statement(1, "slow", 7, 2, 2_000_000),
        make_statement(2, "slow", 8, 1, 1_000_000),
        make_statement(3, "slow", 8, 1, 3_000_000),
        make_statement(3, "slow", 9, 1, 1_500_000),
        make_statement(4, "slow", 7, 0, 1_000_000),
        make_statement(1, "fine", 1, 1, 1_000_000),
        make_statement(2, "fine", 2, 1, 1_999_999),
    ]
    regressions_df = statements.sql_plan_regressions(
        spark, data_folder(sql_stats=rows + rows[:2])
    )
    assert regressions_df.collect() == [(1, "slow", 8, 7, 2.0, 1.0, 2.0, 2)]


def test_standby_events_use_stable_sort_with_nulls_last(spark, data_folder):
    event_values = [
        (None, 1, "undated"),
        (START, None, "open"),
        (START, 5, "z"),
        (START, 5, "a"),
    ]
    events = [
        {"event_time": timestamp, "commit_scn": scn, "event_text": text}
        for timestamp, scn, text in event_values
    ]
    assert_same_rows(
        fleet.standby_event_log(
            spark,
            data_folder(db_catalog=[make_database(1, standby_events=[None, *events])]),
        ).collect(),
        [
            (1, 1, "DB", START, 5, None, "z", None),
            (1, 2, "DB", START, 5, None, "a", None),
            (1, 3, "DB", START, None, None, "open", None),
            (1, 4, "DB", None, 1, None, "undated", None),
        ],
    )


def test_standby_progress_truncates_fractional_seconds_and_keeps_empty_struct(
    spark, data_folder
):
    progress = {
        "applied_scn": 10,
        "applied_time": datetime(2024, 1, 2, 23, 4, 5, 999_999),
        "newest_scn": 12,
    }
    catalog = [
        make_database(1, standby_progress=progress),
        make_database(2, standby_progress={}),
        make_database(3),
    ]
    assert_same_rows(
        fleet.standby_progress_report(spark, data_folder(db_catalog=catalog)).collect(),
        [
            (1, "DB", 10, "2024-01-02_23:04:05", None, None, 12, None),
            (2, "DB", *[None] * 6),
        ],
    )


def test_standby_stats_preserve_raw_values_and_duplicates(spark, data_folder):
    lag_stat = {"stat_name": " Lag", "stat_text": "007"}
    catalog = [
        make_database(1, standby_stats=[lag_stat, None, lag_stat]),
        make_database(2, standby_stats=[]),
    ]
    report_df = fleet.standby_stats_report(spark, data_folder(db_catalog=catalog))
    assert report_df.collect() == [(1, "DB", " Lag", "007", None)] * 2


def test_top_statements_break_ties_by_code_point_and_compute_share_before_limit(
    spark, data_folder
):
    rows = [
        make_statement(1, "a", 0, 1, 30, cpu_time_delta=5),
        make_statement(2, "a", 1, None, 10),
        make_statement(1, "B", 1, 2, 40),
        make_statement(1, "c", 1, 1, 20),
        make_statement(1, "idle", 1, 1, None, dbid=2),
    ]
    assert_same_rows(
        statements.top_statements(
            spark, data_folder(sql_stats=rows * 2), limit=2
        ).collect(),
        [
            (1, 1, "B", 40, 0, 2, 1, 0.4),
            (1, 2, "a", 40, 5, 1, 2, 0.4),
            (2, 1, "idle", 0, 0, 1, 1, None),
        ],
    )


def test_top_wait_events_skip_negative_deltas(spark, data_folder):
    series_by_event = {
        "io": [(0, 0), (4, 6000), (3, 9000)],
        "lock": [(5, 0), (5, 6000), (5, None)],
    }
    counters = [
        make_wait_event(i, name, *series[i])
        for name, series in series_by_event.items()
        for i in range(3)
    ]
    data_dir = data_folder(
        db_snapshots=[snapshot(i) for i in range(3)], counters=counters
    )
    assert_same_rows(
        workload.top_wait_events(spark, data_dir).collect(),
        [
            (1, date(2024, 1, 30), 1, "io", 4, 6000, 1.5),
            (1, date(2024, 1, 30), 2, "lock", 0, 6000, None),
        ],
    )


def test_versions_sort_lexicographically(spark, data_folder):
    versions = [
        ("9.2", 4),
        ("19.0", None),
        ("19.0", 32),
        ("19.0", 4),
        (None, 1),
        ("v1", 1),
    ]
    catalog = [
        make_database(i, db_version=version, timezone_version=tz_version)
        for i, (version, tz_version) in enumerate(versions)
    ]
    catalog.append(make_database(9, db_name="+ASM", db_version="19.0"))
    assert_same_rows(
        fleet.version_inventory(spark, data_folder(db_catalog=catalog)).collect(),
        [
            (3, 1, "DB", "19.0", 4),
            (2, 2, "DB", "19.0", 32),
            (1, 3, "DB", "19.0", None),
            (0, 4, "DB", "9.2", 4),
        ],
    )


def test_wait_deltas_start_after_lookback_cutoff_and_span_snapshot_gaps(
    spark, data_folder
):
    cutoff_snapshot = snapshot(0, begin_interval_time=AS_OF - timedelta(days=3))
    waits_by_snap_id = {0: (1, 1), 1: (10, 100), 3: (7, None), 4: (9, 500)}
    data_dir = data_folder(
        db_snapshots=[
            cutoff_snapshot,
            snapshot(1),
            snapshot(3),
            snapshot(4, error_count=1),
        ],
        counters=[
            make_wait_event(i, "direct path read", *values)
            for i, values in waits_by_snap_id.items()
        ],
    )
    assert_same_rows(
        workload.wait_event_deltas(spark, data_dir).collect(),
        [
            (1, 1, 1, START, hour(0), hour(1), None, None, 3600.0),
            (1, 1, 3, START, hour(2), hour(3), -3, None, 3600.0),
            (1, 1, 4, START, hour(3), hour(4), 2, None, 3600.0),
        ],
    )
