"""Tests for counter, statement and snapshot jobs and their output files, using hand-computed results."""

from datetime import timedelta

import pytest

from fleetlens.operators.snapshots import resolve_snapshot_ranges
from fleetlens.plans import cpu, statements, workload
from fleetlens.plans.definitions import definition
from fleetlens.plans.hosts import capture_to_csv
from fleetlens.plans.registry import JOBS
from fleetlens.primitives.series import BLOCK_SIZE
from fleetlens.sources.tables import FleetTables
from tests.compare import assert_same_rows
from tests.data import (
    START,
    make_counter,
    make_cpu_counters,
    make_host_file,
    make_instance_run,
    snapshot,
    read_output_csv,
    read_output_lines,
)
from tests.plans import get_physical_plan

RESTART = START + timedelta(hours=4)


@pytest.fixture
def restart_and_gap(data_folder) -> str:
    """Write six hourly snapshots, with an error in the third and an instance restart before the fifth."""
    cpu_seconds = {
        1: (1000, 100),
        2: (4600, 460),
        3: (6400, 640),
        4: (11800, 1180),
        5: (50, 5),
        6: (1850, 185),
    }
    return data_folder(
        db_snapshots=[
            snapshot(
                i, error_count=int(i == 3), startup_time=RESTART if i > 4 else START
            )
            for i in cpu_seconds
        ],
        db_instances=[
            make_instance_run(),
            make_instance_run(startup_time=RESTART, host_name=None),
        ],
        counters=[
            row
            for i, values in cpu_seconds.items()
            for row in make_cpu_counters(i, *values)
        ],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (cpu.vcpu_usage, {2: 1.21, 4: 2.42, 6: 0.61}),
        (cpu.cpu_minutes_per_hour, {2: 66, 4: 132, 6: 33}),
        (cpu.db_cpu_per_second, {1: None, 2: 1, 3: 0.5, 4: 1.5, 5: None, 6: 0.5}),
        (cpu.db_cpu_adjacent, {2: 1, 6: 0.5}),
    ],
)
def test_cpu_rates_handle_snapshot_error_restart_and_rounding_tie(
    spark, restart_and_gap, job, expected
):
    assert {
        row.snap_id: row[-1] for row in job(spark, restart_and_gap).collect()
    } == expected


def test_lookback_filter_applies_before_computing_deltas(spark, restart_and_gap):
    usage_df = cpu.vcpu_usage(
        spark, restart_and_gap, as_of=START + timedelta(days=2), days=2, headroom=2
    )
    assert {row.snap_id: row.vcpu for row in usage_df.collect()} == {4: 4.4, 6: 1.1}


def test_rerun_overwrites_csv_output(spark, restart_and_gap, out):
    cpu.vcpu_usage(spark, restart_and_gap, headroom=5, output_dir=out)
    cpu.vcpu_usage(spark, restart_and_gap, output_dir=out)
    assert sorted(read_output_csv(f"{out}/csv")) == [
        ["1", "1", "2", "host1", "SALES", "2024-01-30 03:00:00.000000", "1.21"],
        ["1", "1", "4", "host1", "SALES", "2024-01-30 05:00:00.000000", "2.42"],
        ["1", "1", "6", "", "SALES", "2024-01-30 07:00:00.000000", "0.61"],
    ]


def test_fleet_vcpu_collect_writes_tagged_records_for_selected_databases(
    spark, restart_and_gap, out
):
    cpu.fleet_vcpu_collect(spark, restart_and_gap, dbids=[1], output_dir=out)
    assert (
        min(read_output_lines(f"{out}/lines")) == "|cpu,,6,SALES,2024-01-30 07:00,0.61"
    )
    assert (
        min(read_output_lines(f"{out}/csv")) == "1,cpu,,6,SALES,2024-01-30 07:00,0.61"
    )
    assert cpu.fleet_vcpu_collect(
        spark, restart_and_gap, dbids=[2], output_dir=out
    ).isEmpty()
    assert read_output_lines(f"{out}/lines") == []


def test_collected_lines_round_trip_through_terminal_capture(
    spark, sample_dir, data_folder, out
):
    collected_df = cpu.fleet_vcpu_collect(spark, sample_dir, output_dir=out)
    capture = "\r\nSQL> ".join(
        ["Connected.", *read_output_lines(f"{out}/lines"), "exit"]
    )
    parsed_df = capture_to_csv(
        spark, data_folder(host_files=[make_host_file("/run.cap", capture)])
    )
    assert_same_rows(
        parsed_df.select("snap_id", "vcpu").collect(),
        collected_df.select("snap_id", "vcpu").collect(),
    )


def test_cpu_export_line_format(spark, restart_and_gap, out):
    cpu.db_cpu_per_second(spark, restart_and_gap, output_dir=out)
    assert read_output_lines(f"{out}/lines")[:3] == [
        "!DbStatCpu|host1|SALES|2024-01-30-02-00-00|",
        "!DbStatCpu|host1|SALES|2024-01-30-03-00-00|1.00",
        "!DbStatCpu|host1|SALES|2024-01-30-04-00-00|0.50",
    ]


@pytest.mark.parametrize("job", [cpu.db_cpu_per_second, cpu.os_cpu_counters])
def test_exports_are_globally_sorted_across_part_files(
    spark, sample_dir, settings, out, job
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = job(spark, sample_dir, output_dir=out)
    lines = read_output_lines(f"{out}/lines")
    assert len(lines) == result_df.count()
    assert lines == sorted(lines)


def test_io_volumes_are_scaled_to_bytes_and_requests_are_not(spark, data_folder, out):
    def make_io_counter(snap_id: int, value: int) -> dict:
        key = {
            "dbid": 1,
            "instance_number": 1,
            "snap_id": snap_id,
            "io_kind": "filetype",
            "io_name": "Log File",
        }
        operations = ("small_read", "small_write", "large_read", "large_write")
        return key | {
            f"{operation}_{unit}": value
            for operation in operations
            for unit in ("megabytes", "reqs")
        }

    data_dir = data_folder(
        db_snapshots=[snapshot(1), snapshot(2)],
        db_instances=[make_instance_run()],
        io_counters=[make_io_counter(1, 0), make_io_counter(2, 1800)],
    )
    workload.io_by_filetype(spark, data_dir, output_dir=out)
    assert read_output_lines(f"{out}/lines") == [
        "|host1,1,2,SALES,20240130 03:00,Log File" + ",524288" * 4 + ",0.50" * 4
    ]


def test_deltas_sum_to_last_minus_first_value_per_instance_run(spark, restart_and_gap):
    deltas = (
        workload.counter_deltas(spark, restart_and_gap)
        .where("stat_name = 'DB CPU'")
        .collect()
    )
    assert (
        sum(row.stat_delta or 0 for row in deltas) == (11800 - 1000 + 1850 - 50) * 10**6
    )


def test_statistic_and_time_filters_are_pushed_down(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(workload.redo_daily(spark, sample_dir))
    assert "EqualTo(stat_name,redo size)" in plan
    assert "GreaterThan(begin_interval_time" in plan
    assert "text_value" not in plan
    assert "GreaterThanOrEqual(snap_id" in plan
    # Counters are matched to snapshots without a join. The only join prunes rows by zone map before any shuffle.
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all(
        "BroadcastHashJoin" in join and "LeftSemi" in join and "_slot" in join
        for join in joins
    )


def test_peak_logical_reads_break_ties_by_earliest_snapshot(spark, data_folder):
    counters = [
        make_counter(i, "sysstat", "logical read bytes from cache", v)
        for i, v in enumerate([0, 5, 95, 185], 1)
    ]
    data_dir = data_folder(
        db_snapshots=[snapshot(i) for i in range(1, 5)], counters=counters
    )
    assert workload.peak_logical_reads(spark, data_dir).collect() == [(1, 1, 3, 90)]


def test_memory_settings_are_compared_numerically(spark, data_folder):
    parameters = {
        "sga_max_size": "900",
        "sga_target": "1000",
        "pga_aggregate_limit": "2G",
        "pga_aggregate_target": "7",
    }
    data_dir = data_folder(
        db_snapshots=[snapshot(1)],
        db_instances=[make_instance_run()],
        counters=[
            make_counter(1, "parameter", name, None, text_value=text)
            for name, text in parameters.items()
        ],
    )
    assert workload.latest_memory_settings(spark, data_dir).select(
        "sga_bytes", "pga_bytes"
    ).collect() == [(1000, 7)]


def test_weekly_redo_profile_filters_instances_and_rounds_half_up(spark, data_folder):
    # Three instances write 1/3, 1/12 and 1/12 bytes per second.
    redo_bytes = {1: 1200, 2: 300, 3: 300, 4: 10**9}
    data_dir = data_folder(
        db_snapshots=[snapshot(i, dbid=dbid) for dbid in redo_bytes for i in (1, 2)],
        db_instances=[
            make_instance_run(
                dbid=dbid, instance_name="OTHER" if dbid == 4 else "SALES"
            )
            for dbid in redo_bytes
        ],
        counters=[
            make_counter(i, "sysstat", "redo size", i * redo_bytes[dbid], dbid=dbid)
            for dbid in redo_bytes
            for i in (1, 2)
        ],
    )
    profile_df = workload.weekly_redo_profile(spark, data_dir, instance_names=["SALES"])
    assert_same_rows(
        profile_df.collect(), [("Tuesday", 1, None, 1), ("Tuesday", 2, 1.0, 1)]
    )


def test_statement_reports_handle_zero_executions(spark, data_folder):
    key = {
        "dbid": 1,
        "instance_number": 1,
        "snap_id": 1,
        "sql_id": "a",
        "plan_hash_value": 0,
    }
    metrics = {"executions_delta": 0, "rows_processed_delta": 7, "disk_reads_delta": 3}
    data_dir = data_folder(db_snapshots=[snapshot(1)], sql_stats=[key | metrics])
    (row,) = statements.sql_plan_stats(spark, data_dir).collect()
    assert (row.rows_per_exec, row.disk_reads_per_exec, row.buffer_gets_per_exec) == (
        7,
        30_000,
        None,
    )
    assert statements.sql_exec_history(spark, data_dir).isEmpty()


@pytest.mark.parametrize("job", [statements.sql_exec_history, statements.sql_io_stats])
def test_statement_reports_filter_by_sql_id_and_instance(spark, awkward_dir, job):
    filtered_rows = job(spark, awkward_dir, sql_id="A", instance_number=2).collect()
    assert filtered_rows
    assert_same_rows(
        filtered_rows,
        job(spark, awkward_dir).where("sql_id = 'A' AND instance_number = 2").collect(),
    )


def test_snapshot_range_starts_at_preceding_snapshot(spark, data_folder):
    snapshots_df = FleetTables(
        spark, data_folder(db_snapshots=[snapshot(i) for i in range(1, 20)])
    )["db_snapshots"]
    period = (START + timedelta(hours=10.5), START + timedelta(hours=12.25))
    requests_df = spark.createDataFrame(
        [(1, *period), (2, *period)],
        "dbid bigint, start_time timestamp_ntz, stop_time timestamp_ntz",
    )
    assert_same_rows(
        resolve_snapshot_ranges(requests_df, snapshots_df).collect(),
        [(1, *period, 10, 12), (2, *period, None, None)],
    )


@pytest.mark.parametrize("job", [cpu.cpu_minutes_per_hour, workload.counter_deltas])
def test_delta_jobs_scan_counters_once_without_materializing(
    spark, sample_dir, settings, written_plans, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deltas_df = job(spark, sample_dir)
    deltas_df.collect()
    assert get_physical_plan(deltas_df).count("/counters.parquet") == 1
    assert written_plans == []
