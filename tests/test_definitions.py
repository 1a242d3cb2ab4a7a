"""Test that SQL-expressible jobs match their SQL definitions and use scalable physical plans."""

import re

import pytest

from fleetlens.plans.definitions import definition
from fleetlens.plans.registry import JOBS
from fleetlens.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan

# Matches cross and non-equi joins, row-at-a-time Python UDFs, and unpartitioned windows (first key is a sort order).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


@pytest.mark.parametrize(
    "name",
    [
        "cluster_parameter_drift",
        "host_migration_groups",
        "inventory_export",
        "listener_client_inventory",
        "listener_log_archive",
        "snapshot_retention",
        "stay_history_merge",
        "stream_counter_deltas",
        "stream_host_metrics",
        "stream_vcpu_daily_peaks",
        "vcpu_next_day_forecast",
        "vcpu_smooth_curve",
        "workload_monthly_growth",
        "workload_window_report",
    ],
)
def test_multi_step_jobs_accept_empty_tables(spark, data_folder, name):
    assert JOBS[name](spark, data_folder(**{table: [] for table in SCHEMAS})).isEmpty()


@pytest.mark.parametrize(
    "name", ["memory_parameters", "counter_deltas", "sql_plan_stats", "backup_summary"]
)
def test_dbid_filter_is_pushed_down_to_every_scan(spark, sample_dir, settings, name):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    all_rows = JOBS[name](spark, sample_dir).collect()
    dbids = sorted({row.dbid for row in all_rows})[:2]
    filtered_df = JOBS[name](spark, sample_dir, dbids=dbids)
    scans = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all(
        "In(dbid, " in scan.partition("PushedFilters")[2] for scan in scans
    )
    assert_same_rows(
        filtered_df.collect(), [row for row in all_rows if row.dbid in dbids]
    )
    assert JOBS[name](spark, sample_dir, dbids=[]).isEmpty()


def test_plan_check_detects_unpartitioned_window(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(spark.range(3).selectExpr("row_number() OVER (ORDER BY id)"))
    )
