"""Tests for skew-resistant primitives against brute-force results. Small blocks and partitions exercise boundaries."""

from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from fleetlens.primitives import series
from fleetlens.primitives.components import connected_components
from fleetlens.primitives.intervals import split_into_segments, flatten_intervals
from fleetlens.primitives.joins import lookup_join, salted_lookup_join
from fleetlens.primitives.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_n_per_group,
)
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def gappy_rows() -> list[tuple]:
    """Return series with multi-block gaps, negative positions, one dense column and one sparse column."""
    rng = Random(1)
    return [
        (
            key,
            position,
            rng.choice([None, *range(5)]),
            rng.choice([None] * 9 + [position]),
        )
        for key, count in (("dense", 110), ("sparse", 8), (None, 30), ("single", 1))
        for position in sorted(rng.sample(range(-40, 80), count))
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_finds_previous_non_null_across_blocks(spark, gappy_rows, block_size):
    expected, last_non_null = [], {}
    for key, position, *values in gappy_rows:
        previous = [
            None if value is None else last_non_null.get((key, column))
            for column, value in enumerate(values)
        ]
        expected.append((key, position, *previous))
        last_non_null |= {
            (key, column): value
            for column, value in enumerate(values)
            if value is not None
        }

    df = spark.createDataFrame(gappy_rows, "key string, position bigint, a int, b int")
    result_df = series.with_previous_non_null(
        df, ["key"], "position", ["a", "b"], block_size=block_size
    )
    masked_prev_exprs = [f"IF({name} IS NULL, NULL, prev_{name})" for name in "ab"]
    assert_same_rows(
        result_df.selectExpr("key", "position", *masked_prev_exprs).collect(), expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_deduplicates_and_finds_previous_row_across_blocks(
    spark, gappy_rows, block_size
):
    expected = [
        (*row, prev[1:] if prev[0] == row[0] else None)
        for prev, row in pairwise([("",), *gappy_rows])
    ]
    df = spark.createDataFrame(
        gappy_rows + gappy_rows[::-3], "key string, position bigint, a int, b int"
    )
    result_df = series.deduplicate_with_previous_row(
        df, ["key"], "position", block_size=block_size
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_merges_overlapping_and_adjacent_ranges_across_blocks(spark, block_size):
    ranges = [
        (-9, -3),
        (-2, 0),
        (2, 30),
        (2, 3),
        (5, 6),
        (20, 21),
        (31, 31),
        (33, 34),
        (33, 34),
    ]
    rows = [("a", low, high, low * high) for low, high in ranges] + [("b", 1, 1, 7)]
    ranges_df = spark.createDataFrame(
        rows, "key string, low bigint, high bigint, mark bigint"
    )
    merged_df = series.merge_ranges(
        ranges_df, ["key"], "low", "high", block_size=block_size, mark=F.min
    )
    assert_same_rows(
        merged_df.collect(),
        [("a", -9, 0, 0), ("a", 2, 31, 6), ("a", 33, 34, 1122), ("b", 1, 1, 7)],
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_joins_consecutive_rows_across_blocks(spark, gappy_rows, block_size):
    expected = [
        (*row, prev[2])
        for prev, row in pairwise(gappy_rows)
        if (prev[0], prev[1] + 1) == row[:2]
    ]
    df = spark.createDataFrame(gappy_rows, "key string, position bigint, a int, b int")
    result_df = series.join_consecutive_rows(
        df, ["key"], "position", ["a"], block_size=block_size
    )
    assert_same_rows(result_df.collect(), expected)


def test_long_series_is_distributed_across_partitions(spark):
    df = spark.range(60 * series.BLOCK_SIZE).selectExpr("'hot' AS key", "id")
    for result_df in (
        series.with_previous_non_null(df, ["key"], "id", ["id"]),
        series.join_consecutive_rows(df, ["key"], "id", ["id"]),
        series.deduplicate_with_previous_row(df, ["key"], "id").selectExpr(
            "id", "previous.id AS prev_id"
        ),
    ):
        partition_sizes_df = (
            result_df.where("prev_id = id - 1").groupBy(F.spark_partition_id()).count()
        )
        counts = [row["count"] for row in partition_sizes_df.collect()]
        assert sum(counts) == df.count() - 1
        assert max(counts) < sum(counts) / 3


def test_moving_mean_has_inclusive_bounds_and_ignores_outlier_outside_window(spark):
    rng, half_window = Random(2), timedelta(hours=3)
    start = datetime(1969, 12, 30)
    rows = [
        (rng.choice("ab"), start + timedelta(hours=rng.randrange(100)), rng.random())
        for _ in range(200)
    ]
    rows.append(("a", start - half_window - timedelta(microseconds=1), 1e18))
    expected = []
    for key, time, value in rows:
        window_values = [
            other_value
            for other_key, other_time, other_value in rows
            if other_key == key and abs(other_time - time) <= half_window
        ]
        expected.append((key, time, value, len(window_values), fmean(window_values)))

    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, value double")
    assert_same_rows(
        series.with_moving_mean(df, ["key"], "time", "value", half_window).collect(),
        expected,
    )


def test_global_row_number_spans_partitions(spark):
    numbered_df = with_global_row_number(
        spark.range(5000).repartition(5), [F.desc("id")], "position"
    )
    assert numbered_df.where("position = 5000 - id").count() == 5000
    assert with_global_row_number(spark.range(0), ["id"], "position").count() == 0


def test_group_row_number_handles_hot_and_null_keys(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 10 THEN NULL WHEN id < 2900 THEN 0 ELSE id END AS key"
    )
    numbered_df = with_group_row_number(df, ["key"], ["id"], "position")
    expected = [(i, None, 10, i + 1) for i in range(10)]
    expected += [(i, 0, 2890, i - 9) for i in range(10, 2900)] + [
        (i, i, 1, 1) for i in range(2900, 3000)
    ]
    assert_same_rows(
        numbered_df.select("id", "key", "group_size", "position").collect(), expected
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    top_df = top_n_per_group(
        spark.range(3000).selectExpr("id", "id div 1500 AS key"),
        ["key"],
        [F.desc("id")],
        limit,
    )
    expected = [
        (1500 * (key + 1) - rank, key, rank)
        for key in (0, 1)
        for rank in range(1, limit + 1)
    ]
    assert_same_rows(top_df.collect(), expected)
    assert ("WindowGroupLimit" in get_physical_plan(top_df)) == (limit == 3)


def test_lookup_join_allows_aqe_skew_split_when_chained_on_same_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id < 90000, 0, id) AS key", "id"
    )
    means_df = skewed_df.groupBy("key").agg(F.avg("id").alias("mean"))
    peaks_df = skewed_df.groupBy("key").agg(F.max("id").alias("peak"))
    above_mean_df = lookup_join(skewed_df, means_df, ["key"], condition="id > mean")
    below_peak_df = (
        lookup_join(above_mean_df, peaks_df, ["key"], condition="id < peak")
        .groupBy("key")
        .count()
    )
    assert below_peak_df.collect() == [(0, 44_999)]
    assert get_physical_plan(below_peak_df).count("skew=true") == 2


def test_salted_lookup_join_distributes_hot_key_regardless_of_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(3000).selectExpr("IF(id < 2900, 0, id) AS key", "id")
    means_df = skewed_df.groupBy("key").agg(F.avg("id").alias("mean"))
    joined_df = salted_lookup_join(
        skewed_df, means_df, ["key"], by="id", condition="id > mean"
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in rows) == [
        (0, row_id, 1449.5) for row_id in range(1450, 2900)
    ]
    assert len({row.task for row in rows}) > 4


def test_lookup_join_handles_mixed_width_keys_and_opt_in_null_matching(spark):
    df = spark.createDataFrame([(1,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2**40, "wide"), (None, "none")], "key bigint, name string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left").collect(),
        [(1, "one"), (None, None)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], nulls_match=True).collect(),
        [(1, "one"), (None, "none")],
    )


@pytest.mark.parametrize("batch_size", [1, 10_000])
def test_connected_components_handles_long_chains(spark, settings, batch_size):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
            "spark.sql.shuffle.partitions": "3",
        }
    )
    nodes = Random(3).sample(range(1000), 130)
    chain = nodes[:90]
    star = nodes[90:120]
    cycle = nodes[120:]
    edges = [
        *pairwise(chain),
        *[(node, max(star)) for node in star],
        *pairwise([*cycle, *cycle]),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(roots_df.collect(), expected)


def test_interval_flattening_matches_brute_force_for_hot_key(spark):
    rng = Random(4)

    def random_date() -> date:
        return date(2024, 1, 1) + timedelta(days=rng.randrange(300))

    starts = [random_date() for _ in range(250)]
    intervals = [
        (
            0,
            start,
            start + timedelta(days=rng.choice([-9, 1, 2, 7, 20, 70])),
            rng.randrange(150),
            rng.randrange(999),
        )
        for start in starts
    ]
    segments = list(
        pairwise(sorted({bound for row in intervals for bound in row[1:3]}))
    )
    matched_items = {row[3] for row in intervals if row[1:3] in segments}
    expected_counts, expected_flattened = [], []
    for segment in segments:
        covering = [
            row for row in intervals if row[1] <= segment[0] and row[2] >= segment[1]
        ]
        exact_matches = [row[3:] for row in covering if row[1:3] == segment]
        fill_candidates = [row[3:] for row in covering if row[3] not in matched_items]
        fill_values = tuple(map(max, zip(*fill_candidates))) or (None, None)
        expected_counts.append((0, *segment, len(exact_matches), len(covering)))
        expected_flattened += [
            (0, *segment, *values, segment == segments[-1])
            for values in exact_matches or [fill_values]
        ]

    df = spark.createDataFrame(
        intervals, "key int, start_date date, end_date date, item int, price int"
    )
    assert_same_rows(split_into_segments(df, "key").collect(), expected_counts)
    assert_same_rows(
        flatten_intervals(df, "key", ["item"], ["item", "price"]).collect(),
        expected_flattened,
    )
