"""Tests for jobs with no exact SQL reference result: sketches, forecasting and curve smoothing."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random
from statistics import fmean

import numpy as np
import pytest

from fleetlens.operators.capacity import compute_hourly_quantiles
from fleetlens.operators.smoothing import smooth_curve
from fleetlens.operators.statements import estimate_daily_distinct_counts
from fleetlens.plans import capacity, hosts, statements
from fleetlens.plans.definitions import definition
from fleetlens.sources.tables import FleetTables
from tests.compare import assert_same_rows, connect_duckdb
from tests.data import START, make_cpu_counters, snapshot, read_output_csv


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimates, probabilities, values) -> None:
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - 0.01) * len(values)), 1)
        max_rank = min(math.ceil((probability + 0.01) * len(values)), len(values))
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_vcpu_quantiles_are_within_rank_error(spark, either_dir):
    query = f"SELECT hour(begin_time), list(vcpu) FROM ({definition('readings')}) GROUP BY ALL"
    exact = dict(connect_duckdb(either_dir).execute(query).fetchall())
    rows = capacity.vcpu_quantiles_approx(spark, either_dir).collect()
    assert {row.hour_of_day: row.reading_count for row in rows} == {
        hour: len(v) for hour, v in exact.items()
    }
    for hour, _, *estimates in rows:
        assert_within_rank_error(estimates, (0.5, 0.95, 0.99), exact[hour])


def test_vcpu_quantiles_stay_accurate_when_merging_compressed_summaries(spark):
    row_count = 300_000
    readings = spark.range(0, row_count, 1, 16).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS begin_time", "id * 1D AS vcpu"
    )
    assert_within_rank_error(
        compute_hourly_quantiles(readings, 1000).first()[2:],
        (0.5, 0.95, 0.99),
        range(row_count),
    )


def test_nfs_quartiles_are_within_rank_error(spark, either_dir):
    query = f"SELECT op_type, list(latency) FROM ({definition('nfs_samples')}) WHERE latency IS NOT NULL GROUP BY ALL"
    exact = dict(connect_duckdb(either_dir).execute(query).fetchall())
    rows = hosts.nfs_latency_quantiles_approx(spark, either_dir).collect()
    assert {row.op_type for row in rows} == {"read", "write"}
    for op_type, count, minimum, *quartiles, maximum in rows:
        assert (count, minimum, maximum) == (
            len(exact[op_type]),
            min(exact[op_type]),
            max(exact[op_type]),
        )
        assert_within_rank_error(quartiles, (0.25, 0.5, 0.75), exact[op_type])


def test_distinct_statement_estimates_are_close_to_exact_counts(spark, either_dir):
    query = f"""
        SELECT begin_time::DATE, [count(DISTINCT sql_id), count(DISTINCT (sql_id, plan_hash_value))]
        FROM ({definition("timed_statements")}) GROUP BY ALL"""
    exact = dict(connect_duckdb(either_dir).execute(query).fetchall())
    estimates = {
        day: counts
        for day, *counts in statements.distinct_statements_approx(
            spark, either_dir
        ).collect()
    }
    assert estimates.keys() == exact.keys()
    for day, counts in estimates.items():
        assert counts == pytest.approx(exact[day], rel=0.05, abs=2)


def test_distinct_statement_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark, data_folder
):
    snapshots = FleetTables(spark, data_folder(db_snapshots=[snapshot(1)]))[
        "db_snapshots"
    ]
    sql_stats = spark.range(600_000).selectExpr(
        "1L AS dbid",
        "1 AS instance_number",
        "1L AS snap_id",
        "hex(id div 6) AS sql_id",
        "id % 3 AS plan_hash_value",
    )
    assert estimate_daily_distinct_counts(sql_stats, snapshots).first()[
        1:
    ] == pytest.approx((100_000, 300_000), rel=0.03)


def test_forecast_beats_baseline_on_holdout_day(spark, sample_dir, out):
    rows = capacity.vcpu_next_day_forecast(spark, sample_dir, output_dir=out).collect()
    expected_sql = f"""
        SELECT dbid, instance_number, snap_id, vcpu, avg(vcpu) FILTER (is_training) OVER own
        FROM (SELECT *, end_time < TIMESTAMP '2024-01-30' AS is_training FROM ({definition("readings")}))
        WINDOW own AS (PARTITION BY dbid, instance_number)
        QUALIFY NOT is_training AND count(*) FILTER (is_training) OVER own >= 24"""
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(sample_dir).execute(expected_sql).fetchall(),
    )

    model_mae, baseline_mae = (
        fmean(abs(row[name] - row.vcpu) for row in rows)
        for name in ("predicted_vcpu", "baseline_vcpu")
    )
    assert model_mae < 0.8 * baseline_mae
    header, values = read_output_csv(f"{out}/errors")
    metrics = dict(zip(header, map(float, values)))
    assert metrics == pytest.approx(
        {
            "reading_count": len(rows),
            "model_mae": model_mae,
            "baseline_mae": baseline_mae,
        }
    )


def test_forecast_learns_seasonality_without_data_leakage(spark, data_folder):
    snap_ids = range(-24 * 21, 23)

    def seasonal_load(snap_id: int) -> float:
        begin_time = snapshot(snap_id)["begin_interval_time"]
        return (2 + math.sin(begin_time.hour * math.pi / 12)) * (
            0.5 if begin_time.weekday() >= 5 else 1
        )

    load_profiles = {
        1: seasonal_load,
        2: lambda i: (
            seasonal_load(i)
            if snapshot(i)["end_interval_time"] < datetime(2024, 1, 30)
            else 50
        ),
        3: lambda i: 0,
        4: lambda i: -1,
    }
    counters = []
    for dbid, load_fn in load_profiles.items():
        totals = np.cumsum([round(3600 * load_fn(i)) for i in snap_ids])
        counters += [
            row
            for i, total in zip(snap_ids, totals)
            for row in make_cpu_counters(i, int(total), dbid=dbid)
        ]
    counters += [row for i in range(-20, 23) for row in make_cpu_counters(i, i, dbid=5)]
    folder = data_folder(
        db_snapshots=[snapshot(i, dbid=dbid) for dbid in range(1, 6) for i in snap_ids],
        counters=counters,
    )

    predicted = defaultdict(dict)
    for row in capacity.vcpu_next_day_forecast(spark, folder).collect():
        predicted[row.dbid][row.snap_id] = row.predicted_vcpu
    assert predicted.keys() == load_profiles.keys()
    assert predicted[1] == pytest.approx(
        {i: seasonal_load(i) for i in range(-1, 23)}, rel=0.03
    )
    assert predicted[2] == predicted[1]
    assert all(value == 0 for dbid in (3, 4) for value in predicted[dbid].values())


def fit_curves(
    spark, points: list[tuple], span: float = 0.75, count: int = 25, clip=False
) -> dict[int, list]:
    rows = [
        (dbid, START + timedelta(hours=hours), float(vcpu))
        for dbid, hours, vcpu in points
    ]
    timeline = spark.createDataFrame(
        rows, "dbid bigint, end_time timestamp_ntz, vcpu double"
    )
    curves = defaultdict(list)
    for row in sorted(smooth_curve(timeline, span, count, clip).collect()):
        curves[row.dbid].append(
            ((row.curve_time - START) / timedelta(hours=1), row.smooth_vcpu)
        )
    return curves


def local_regression(x: np.ndarray, y: np.ndarray, x0: float, span: float) -> float:
    distance = np.abs(x - x0)
    weight = (
        np.clip(
            1 - (distance / np.sort(distance)[int(span * len(x)) - 1]) ** 3, 0, None
        )
        ** 3
    )
    return np.polyfit(x - x0, y, 2, w=np.sqrt(weight))[-1]


@pytest.mark.parametrize(
    ("step_hours", "span", "tolerance"),
    [(1, 0.75, 1e-6), (1, 0.2, 1e-6), (0.25, 0.75, 0.01)],
)
def test_smooth_curve_matches_local_regression(spark, step_hours, span, tolerance):
    rng = Random(5)
    x = np.array(
        [hour for hour in np.arange(0, 400, step_hours) if rng.random() < 0.8],
        dtype=float,
    )
    y = 3 + np.sin(x / 40) + np.array([rng.gauss(0, 0.3) for _ in x])
    curve = fit_curves(spark, [(1, *point) for point in zip(x, y)], span)[1]
    assert [hours for hours, _ in curve] == pytest.approx(np.linspace(x[0], x[-1], 25))
    assert [value for _, value in curve] == pytest.approx(
        [local_regression(x, y, hours, span) for hours, _ in curve], abs=tolerance
    )


def test_smooth_curve_handles_very_short_timelines(spark):
    sparse_points = [
        (4, hours, vcpu)
        for hours, vcpu in ((0, 1), (1, 9), (2, 1), (2000, 1), (2001, 9))
    ]
    curves = fit_curves(
        spark,
        [(1, 0, 2), (2, 0, 1), (2, 0, 3), (3, 0, 1), (3, 10, 3), *sparse_points],
        count=3,
    )
    assert np.allclose(curves[1], [(0, 2)])
    assert np.allclose(curves[2], [(0, 2)])
    assert np.allclose(curves[3], [(0, 1), (5, 2), (10, 3)])
    assert not all(1 <= value <= 9 for _, value in curves[4])
    assert all(
        1 <= value <= 9
        for _, value in fit_curves(spark, sparse_points, count=3, clip=True)[4]
    )


def test_every_timeline_has_curve_clipped_to_its_range(spark, either_dir):
    query = f"""
        SELECT dbid, min(end_time), max(end_time), min(vcpu), max(vcpu)
        FROM ({definition("cluster_vcpu_timeline")}) GROUP BY ALL"""
    ranges = {
        dbid: bounds
        for dbid, *bounds in connect_duckdb(either_dir).execute(query).fetchall()
    }
    curves = defaultdict(list)
    for row in sorted(
        capacity.vcpu_smooth_curve(spark, either_dir, clip=True).collect()
    ):
        curves[row.dbid].append(row)
    assert curves.keys() == ranges.keys()
    for dbid, (min_time, max_time, min_vcpu, max_vcpu) in ranges.items():
        assert (curves[dbid][0].curve_time, curves[dbid][-1].curve_time) == (
            min_time,
            max_time,
        )
        assert all(
            min_vcpu - 1e-9 <= row.smooth_vcpu <= max_vcpu + 1e-9
            for row in curves[dbid]
        )
