"""Tests that the daily rollup matches a full recompute, reads only days with new data and survives source purges."""

import os
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.functions.times import Period
from fleetlens.operators.rollups import compute_monthly_growth
from fleetlens.plans.definitions import definition
from fleetlens.plans.streams import workload_daily_rollup
from fleetlens.sinks.layers import LayeredFolder
from fleetlens.sources.tables import FleetTables
from fleetlens.streaming.daily_rollup import DailyRollup
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import make_counter, read_rows, snapshot, write_tables
from tests.plans import task_totals

# Snapshots 1-23 begin on the first day, 24-47 on the second and 48-71 on the third.
DAYS = date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)


def make_history(snap_ids, statistics: int = 1) -> dict[str, list[dict]]:
    """Build snapshot and counter rows in which every statistic increases by 10 per snapshot."""
    counters = [
        make_counter(snap_id, "sysstat", f"calls {i}", 10 * snap_id)
        for snap_id in snap_ids
        for i in range(statistics)
    ]
    return {
        "db_snapshots": [snapshot(snap_id) for snap_id in snap_ids],
        "counters": counters,
    }


def collect_daily_amounts(daily_df) -> dict[date, int]:
    return dict(daily_df.select("day", "amount").collect())


def test_rollup_matches_full_recompute_after_out_of_order_data_and_crash(
    spark, awkward_dir, data_folder, monkeypatch, out
):
    def fail_commit(*_):
        raise InterruptedError

    tables = {
        name: read_rows(awkward_dir, name) for name in ("db_snapshots", "counters")
    }
    for rows in tables.values():
        Random(3).shuffle(rows)
    for batch_index in range(3):
        input_dir = data_folder(
            **{name: rows[batch_index::3] for name, rows in tables.items()}
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(LayeredFolder, "commit", fail_commit)
                workload_daily_rollup(spark, input_dir, output_dir=out)
        else:
            daily_df = workload_daily_rollup(spark, input_dir, output_dir=out)
    assert (
        assert_matches_sql(daily_df, awkward_dir, definition("workload_daily_rollup"))
        > 0
    )


def test_late_arriving_value_updates_its_day_and_next_day_baseline(
    spark, data_folder, out
):
    workload_daily_rollup(
        spark,
        data_folder(
            **make_history([snap_id for snap_id in range(1, 60) if snap_id != 23])
        ),
        output_dir=out,
    )
    existing_files = set(Path(out).rglob("*.parquet"))
    daily_df = workload_daily_rollup(
        spark, data_folder(**make_history([23])), output_dir=out
    )
    assert collect_daily_amounts(daily_df) == dict(zip(DAYS, (220, 240, 120)))
    written_tables = [
        pq.ParquetFile(file).read()
        for file in set(Path(out).rglob("*.parquet")) - existing_files
    ]
    assert sorted(
        day for table in written_tables for day in table["day"].to_pylist()
    ) == list(DAYS[:2])


def test_new_file_is_processed_regardless_of_modification_time(spark, data_folder, out):
    input_dir = data_folder(**make_history([1, 2]))
    workload_daily_rollup(spark, input_dir, output_dir=out)
    existing_files = set(Path(input_dir).glob("*/*.parquet"))
    for file in (
        set(Path(data_folder(**make_history([3]))).glob("*/*.parquet")) - existing_files
    ):
        os.utime(file, (10**9, 10**9))
    assert collect_daily_amounts(
        workload_daily_rollup(spark, input_dir, output_dir=out)
    ) == {DAYS[0]: 20}


def test_batch_does_not_shuffle_counters_from_unchanged_days(spark, data_folder, out):
    history = FleetTables(
        spark, data_folder(**make_history(range(1, 1000), statistics=100))
    )
    rollup = DailyRollup(spark, out)
    with task_totals(spark) as task_metrics:
        rollup.apply(history["db_snapshots"].where("snap_id = 30"), history)
    assert set(rollup.read().select("day", "amount").collect()) == {(DAYS[1], 240)}
    assert task_metrics["shuffled"] < 3000


def test_rollup_retains_purged_days_and_prunes_month_partitions(spark, tmp_path, out):
    rollup = DailyRollup(spark, out)
    for name, snap_ids in (("whole", range(1, 50)), ("purged", range(40, 60))):
        history = FleetTables(
            spark, write_tables(tmp_path / name, **make_history(snap_ids))
        )
        rollup.apply(
            rollup.prepare(history["counters"], history["db_snapshots"]), history
        )
    assert collect_daily_amounts(rollup.read()) == dict(zip(DAYS, (220, 240, 120)))
    assert collect_daily_amounts(
        rollup.read(Period(datetime(2024, 1, 30, 1), datetime(2024, 2, 1)))
    ) == {DAYS[1]: 240}

    february_df = rollup.read(Period(datetime(2024, 2, 1)))
    assert collect_daily_amounts(february_df) == {DAYS[2]: 120}
    assert all("month=2024-02-01" in file for file in february_df.inputFiles())


def test_monthly_growth_requires_nonzero_rate_in_previous_calendar_month(spark):
    amounts_by_day = {(1, 9): 10, (1, 5): 10, (2, 1): 30, (4, 1): 0, (5, 1): 7}
    rows = [
        (date(2024, *month_day), amount) for month_day, amount in amounts_by_day.items()
    ]
    series_key_exprs = [
        "1 AS dbid",
        "1 AS instance_number",
        "'sysstat' AS stat_group",
        "'calls' AS stat_name",
    ]
    daily_df = spark.createDataFrame(rows, "day date, amount bigint").selectExpr(
        "*",
        *series_key_exprs,
        "1000000 AS covered_micros",
        "double(amount) AS peak_rate",
    )
    assert_same_rows(
        compute_monthly_growth(daily_df)
        .selectExpr("month(month)", "days", "rate", "day(busiest_day)", "growth")
        .collect(),
        [
            (1, 2, 10.0, 5, None),
            (2, 1, 30.0, 1, 3.0),
            (4, 1, 0.0, 1, None),
            (5, 1, 7.0, 1, None),
        ],
    )
