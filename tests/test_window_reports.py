"""Tests for workload reports over a user-specified time window."""

from datetime import timedelta
from pathlib import Path

import pytest
from fleetlens.plans.workload import workload_window_report
from tests.compare import assert_same_rows
from tests.data import START, make_counter, snapshot

# This window resolves to snapshots 2 through 4.
WINDOW = {"start": START + timedelta(hours=2.5), "stop": START + timedelta(hours=4.25)}


@pytest.fixture
def folder(data_folder) -> str:
    def make_statement(snap_id: int, sql_id: str, elapsed_micros: int) -> dict:
        key = {
            "dbid": 1,
            "instance_number": 1,
            "snap_id": snap_id,
            "sql_id": sql_id,
            "plan_hash_value": 0,
        }
        return key | {"elapsed_time_delta": elapsed_micros}

    snapshots = [snapshot(i, dbid=dbid) for dbid in (1, 2) for i in range(7)]
    snapshots += [
        snapshot(3, instance_number=2),
        snapshot(2, dbid=3),
        snapshot(4, dbid=3, startup_time=WINDOW["stop"]),
    ]
    counters = [
        make_counter(i, "time_model", "DB time", i * 45_000_000) for i in range(7)
    ]
    counters += [
        make_counter(i, "sysstat", "physical read total bytes", -i) for i in range(7)
    ]
    counters += [
        make_counter(i, "event", name, 0, time_waited_micro=i)
        for i in range(7)
        for name in ('<a> "b"', "c")
    ]
    statements = [
        make_statement(2, "before", 99),
        make_statement(3, "z", 2),
        make_statement(4, "z", 2),
        *[make_statement(4, "y", 3)] * 2,
    ]
    return data_folder(db_snapshots=snapshots, counters=counters, sql_stats=statements)


def test_metrics_require_both_boundary_snapshots_from_same_instance_run(spark, folder):
    assert_same_rows(
        workload_window_report(spark, folder, **WINDOW).collect(),
        [
            (1, 1, 2, 4, "ok", 120.0, 1.5, None, -2, None, '<a> "b"', "z"),
            (1, 2, 2, 4, "incomplete", *[None] * 7),
            (2, 1, 2, 4, "ok", 120.0, *[None] * 6),
            (3, 1, 2, 4, "restarted", *[None] * 7),
        ],
    )


def test_single_database_run_overwrites_only_its_partition(spark, folder, out):
    def get_pages_by_partition() -> dict[str, Path]:
        pages = list(Path(out).rglob("*.htm"))
        assert len(pages) == 2
        return {page.parent.parent.name: page for page in pages}

    workload_window_report(spark, folder, **WINDOW, output_dir=out)
    pages_before = get_pages_by_partition()
    html = pages_before["dbid=1"].read_text()
    assert (
        html.startswith("<!DOCTYPE html>")
        and "DB: 1, Inst: 1, Snaps: 2-4</title>" in html
    )
    assert "<th>Top wait event</th><td>&lt;a&gt; &quot;b&quot;</td>" in html

    assert (
        workload_window_report(
            spark, folder, **WINDOW, dbids=[2], output_dir=out
        ).count()
        == 1
    )
    assert (
        get_pages_by_partition()["dbid=1"] == pages_before["dbid=1"]
        and get_pages_by_partition()["dbid=2"] != pages_before["dbid=2"]
    )


def test_page_writes_are_distributed_across_tasks(spark, data_folder, settings, out):
    settings({"spark.sql.shuffle.partitions": "4"})
    snapshots = [snapshot(i, dbid=dbid) for dbid in range(40) for i in (2, 4)]
    data_dir = data_folder(db_snapshots=snapshots, counters=[], sql_stats=[])
    for _ in range(2):
        workload_window_report(spark, data_dir, **WINDOW, output_dir=out)
        task_ids = [page.name.split("-")[1] for page in Path(out).rglob("*.htm")]
        assert len(task_ids) == 40 and len(set(task_ids)) == 4
