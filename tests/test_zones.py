"""Tests that the cost of a job over a fixed period stays roughly constant as earlier history grows."""

import os
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fleetlens.sources.schemas import FACT_TABLES
from fleetlens.sources.tables import FleetTables
from fleetlens.sources.zones import FileZoneMap, SnapshotZoneFilter
from tests.data import make_counter, make_instance_run, snapshot
from tests.plans import task_totals

DAY = timedelta(days=1)
IO_COLUMNS = [
    "_".join(parts)
    for parts in product(["small", "large"], ["read", "write"], ["megabytes", "reqs"])
]
MEMORY_PARAMETERS = [
    make_counter(0, "parameter", name, None, text_value="7")
    for name in ("sga_target", "pga_aggregate_target")
]


def make_history(hours: range, first_snap_ids: dict[int, int]) -> dict[str, list[dict]]:
    """Build hourly snapshots with 50 rows per fact table each, offsetting IDs by each database's first snapshot ID."""
    tables = {"db_snapshots": [], **{name: [] for name in FACT_TABLES}}
    for dbid, first_snap_id in first_snap_ids.items():
        for hour in hours:
            snapshot_key = {
                "dbid": dbid,
                "instance_number": 1,
                "snap_id": first_snap_id + hour,
            }
            io_row = (
                snapshot_key | {"io_kind": "filetype"} | dict.fromkeys(IO_COLUMNS, hour)
            )
            wait_events = [
                make_counter(0, "event", f"wait {n}", hour, time_waited_micro=hour * n)
                for n in range(48)
            ]
            tables["db_snapshots"].append(snapshot(hour, export_id=dbid) | snapshot_key)
            tables["counters"] += [
                row | snapshot_key for row in MEMORY_PARAMETERS + wait_events
            ]
            for n in range(50):
                tables["io_counters"].append(io_row | {"io_name": str(n)})
                tables["sql_stats"].append(
                    snapshot_key
                    | {"sql_id": str(n), "plan_hash_value": 0, "elapsed_time_delta": n}
                )
    return tables


def run_with_metrics(spark, job, folder: str) -> tuple[list, dict[str, int]]:
    with task_totals(spark) as metrics:
        rows = job(spark, folder).collect()
    assert rows
    return rows, metrics


def test_zone_map_does_not_prune_new_or_modified_files_until_refreshed(
    spark, data_folder
):
    def get_values_and_file_count(snap_id: int) -> tuple[list[int], int]:
        tables = FleetTables(spark, folder)
        counters_df = tables.around(
            tables["db_snapshots"].where(f"snap_id = {snap_id}")
        )["counters"]
        return sorted(row.stat_value for row in counters_df.collect()), len(
            counters_df.inputFiles()
        )

    folder = data_folder(
        db_snapshots=[snapshot(1), snapshot(2)],
        counters=[make_counter(1, "a", "b", 10)],
    )
    (first_file,) = Path(folder, "counters.parquet").iterdir()
    data_folder(counters=[make_counter(2, "a", "b", 20)])
    zone_map = FileZoneMap(spark, folder)
    zone_map.refresh()
    assert get_values_and_file_count(2) == ([20], 1)

    data_folder(counters=[make_counter(2, "a", "late", 30)])
    pq.write_table(
        pq.read_table(first_file).set_column(2, "snap_id", [[2]]), first_file
    )
    os.utime(first_file, (0, 0))
    assert get_values_and_file_count(2) == ([10, 20, 30], 3)

    zone_map.refresh()
    assert (
        get_values_and_file_count(1) == ([], 0) and zone_map.table.read().count() == 3
    )


@pytest.mark.parametrize("slots", [2**18, 3])
def test_zone_filter_retains_all_matching_rows_despite_slot_collisions(
    spark, monkeypatch, slots
):
    monkeypatch.setattr("fleetlens.sources.zones._SLOTS", slots)
    key_exprs = [
        "id % 20 - 9 AS dbid",
        "int(id % 3) AS instance_number",
        "id - 2000 AS snap_id",
    ]
    facts_df = spark.range(4000).selectExpr(key_exprs)
    target_snapshots_df = facts_df.where(
        "snap_id BETWEEN 150 * dbid AND 150 * dbid + 100"
    )
    filtered_rows = (
        SnapshotZoneFilter.of(target_snapshots_df).narrow(facts_df).collect()
    )
    assert set(filtered_rows) >= set(target_snapshots_df.collect()) and (
        slots == 3 or len(filtered_rows) == target_snapshots_df.count()
    )
