"""Tests for parameter history and cluster parameter drift, using hand-computed expected results."""

from datetime import timedelta

import pytest

from fleetlens.plans.workload import cluster_parameter_drift, parameter_history
from tests.compare import assert_same_rows
from tests.data import START, make_counter, snapshot

HOUR = timedelta(hours=1)


def make_parameter(snap_id: int, value: str | None, **overrides) -> dict:
    return make_counter(
        snap_id, "parameter", "sga_target", None, text_value=value, **overrides
    )


def test_history_spans_gaps_and_nulls_and_tracks_reverted_values(spark, data_folder):
    restarted = {"startup_time": START + 9000 * HOUR}
    snapshots = [*map(snapshot, (1, 2, 3, 4, 8999)), snapshot(9001, **restarted)]
    values = {
        1: "1G",
        2: None,
        3: "1G",
        4: "2G",
        5: "has no snapshot",
        8999: "2G",
        9001: "1G",
    }
    input_dir = data_folder(
        db_snapshots=snapshots * 2,
        counters=[make_parameter(*entry) for entry in values.items()] * 2,
    )
    assert_same_rows(
        parameter_history(spark, input_dir)
        .drop("dbid", "instance_number", "parameter")
        .collect(),
        [
            ("1G", 1, START + HOUR, START + 4 * HOUR, None, None),
            ("2G", 4, START + 4 * HOUR, START + 9001 * HOUR, "1G", False),
            ("1G", 9001, START + 9001 * HOUR, None, "2G", True),
        ],
    )


def test_drift_baseline_uses_majority_then_lowest_instance_and_ignores_stale_members(
    spark, data_folder
):
    # Maps (dbid, instance number) to (last snapshot ID, parameter value).
    members = {
        (1, 1): (50, "1G"),
        (1, 2): (50, "2G"),
        (1, 3): (26, "2G"),
        (1, 4): (25, "1G"),
    }
    members |= {
        (2, 1): (7, "9G"),
        (2, 2): (7, "1G"),
        (3, 1): (7, "1G"),
        (3, 2): (7, None),
    }
    snapshots, counters = [], []
    for (dbid, instance_number), (last_snap_id, value) in members.items():
        instance = {"dbid": dbid, "instance_number": instance_number}
        snapshots += [snapshot(1, **instance), snapshot(last_snap_id, **instance)]
        counters += [
            make_parameter(1, f"{instance_number}M", **instance),
            *[make_parameter(last_snap_id, value, **instance)] * (5 - instance_number),
        ]
    input_dir = data_folder(db_snapshots=snapshots, counters=counters)
    assert_same_rows(
        cluster_parameter_drift(spark, input_dir).drop("parameter").collect(),
        [(1, 1, 50, "1G", "2G", 3), (2, 2, 7, "1G", "9G", 2)],
    )
    with pytest.raises(ValueError, match="max_lag"):
        cluster_parameter_drift(spark, input_dir, max_lag=-1)
