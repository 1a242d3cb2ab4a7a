"""Streams end in the same state as their definitions, whatever the arrival order, batches and restarts."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetlens.plans import streams
from fleetlens.plans.definitions import definition
from fleetlens.plans.hosts import host_metric_buckets
from fleetlens.sinks.buckets import Reach
from fleetlens.sources.tables import FleetTables
from fleetlens.streaming.counters import CounterDeltas, VcpuDailyPeaks
from fleetlens.streaming.follow import run_foreach_batch
from fleetlens.streaming.host_metrics import HostMetricBuckets
from fleetlens.streaming.report_index import ReportIndex
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import (
    make_cpu_counters,
    make_host_file,
    only_bucket_of,
    read_rows,
    snapshot,
)
from tests.plans import get_physical_plan


@pytest.mark.parametrize(
    ("job", "feed", "table"),
    [
        (streams.stream_host_metrics, HostMetricBuckets, "host_files"),
        (streams.stream_report_index, ReportIndex, "host_files"),
        (streams.stream_counter_deltas, CounterDeltas, "counters"),
        (streams.stream_vcpu_daily_peaks, VcpuDailyPeaks, "counters"),
    ],
)
def test_shuffled_arrivals_and_a_crash(
    spark, awkward_dir, data_folder, monkeypatch, out, job, feed, table
):
    rows = read_rows(awkward_dir, table)
    Random(6).shuffle(rows)
    folder = data_folder(
        db_snapshots=read_rows(awkward_dir, "db_snapshots"), **{table: rows[0::3]}
    )
    job(spark, folder, output_dir=out)

    data_folder(**{table: rows[1::3]})
    data_folder(**{table: rows[2::3]})
    apply = feed.apply

    def crash_before_progress_is_saved(*arguments):
        apply(*arguments)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(feed, "apply", crash_before_progress_is_saved)
        job(spark, folder, files_per_batch=1, output_dir=out)

    result = job(spark, folder, files_per_batch=1, output_dir=out)
    assert_matches_sql(result, awkward_dir, definition(job.__name__))


@pytest.mark.parametrize(
    "job", [streams.stream_counter_deltas, streams.stream_vcpu_daily_peaks]
)
def test_a_feed_of_one_snapshot_per_run_loses_nothing(spark, data_folder, out, job):
    # Database 1 delivers in step, 2 its counters a run early, and 3 its snapshots.
    for step in range(4):
        ids = {1: (step, step), 2: (step - 1, step), 3: (step, step - 1)}
        snapshots = [
            snapshot(i, dbid=dbid) for dbid, (i, _) in ids.items() if 0 <= i < 3
        ]
        counters = [
            row
            for dbid, (_, i) in ids.items()
            if 0 <= i < 3
            for row in make_cpu_counters(i, i * i, dbid=dbid)
        ]
        folder = data_folder(db_snapshots=snapshots, counters=counters)
        assert_matches_sql(
            job(spark, folder, output_dir=out), folder, definition(job.__name__)
        )


def test_a_snapshot_that_comes_alone_releases_its_values_and_retires_them(
    spark, data_folder, out
):
    folder = data_folder(
        db_snapshots=[snapshot(1)],
        counters=make_cpu_counters(1, 0) + make_cpu_counters(2, 1800),
    )
    assert streams.stream_vcpu_daily_peaks(spark, folder, output_dir=out).isEmpty()
    data_folder(db_snapshots=[snapshot(2)])
    assert [
        row.peak_vcpu
        for row in streams.stream_vcpu_daily_peaks(
            spark, folder, output_dir=out
        ).collect()
    ] == [0.5]
    assert {
        row.snap_id for row in VcpuDailyPeaks(spark, out).waiting.table.read().collect()
    } == {1, 3}


@pytest.mark.parametrize(
    "make_feed", [VcpuDailyPeaks, partial(CounterDeltas, max_gap=timedelta(hours=2))]
)
def test_values_that_are_delivered_again_do_not_wait(
    spark, data_folder, out, make_feed
):
    ids = [*range(4090, 4094), *range(4095, 4100)]
    rows = [row for i in range(4090, 4100) for row in make_cpu_counters(i, i)]
    tables = FleetTables(
        spark,
        data_folder(
            db_snapshots=[snapshot(i) for i in range(4090, 4100)], counters=rows
        ),
    )
    feed = make_feed(spark, out)

    def deliver(*snap_ids: int) -> tuple[list, list]:
        counters = tables["counters"].where(F.col("snap_id").isin(*snap_ids))
        feed.apply(
            feed.prepare(counters, tables["db_snapshots"].limit(0)),
            tables["db_snapshots"],
        )
        return sorted(feed.waiting.table.read().collect(), key=str), sorted(
            feed.read().collect()
        )

    def retired() -> set[tuple]:
        return {
            pair
            for row in feed.waiting.retired.table.read().collect()
            for pair in zip(row.firsts, row.stops)
        }

    state = deliver(*ids)
    assert retired() == {(4091, 4094), (4096, 4100)}
    assert deliver(4092) == state and deliver(4095, 4098) == state
    waiting, _ = deliver(4094)
    assert {row.snap_id for row in waiting} == {4090, 4100} and retired() == {
        (4091, 4096),
        (4096, 4100),
    }


def test_a_day_that_comes_in_many_batches_counts_all_its_readings(
    spark, data_folder, out
):
    for snap_ids in (range(8), [8]):
        counters = [
            row for i in snap_ids for row in make_cpu_counters(i, 100 * i - i * i)
        ]
        folder = data_folder(
            db_snapshots=[snapshot(i) for i in snap_ids], counters=counters
        )
        peaks = streams.stream_vcpu_daily_peaks(spark, folder, output_dir=out)
    assert_matches_sql(peaks, folder, definition("stream_vcpu_daily_peaks"))


def test_counters_of_one_database_touch_only_its_own_bucket(spark, data_folder, out):
    def deliver(dbids, snap_ids) -> str:
        return data_folder(
            db_snapshots=[snapshot(i, dbid=dbid) for dbid in dbids for i in snap_ids],
            counters=[
                row
                for dbid in dbids
                for i in snap_ids
                for row in make_cpu_counters(i, i, dbid=dbid)
            ],
        )

    streams.stream_counter_deltas(spark, deliver(range(12), [1, 2]), output_dir=out)
    folder = deliver([3], [3])
    with only_bucket_of(3, out):
        deltas = streams.stream_counter_deltas(spark, folder, output_dir=out)
    assert assert_matches_sql(deltas, folder, definition("stream_counter_deltas")) == 26


def test_a_late_sample_revises_its_bucket_and_no_other(spark, data_folder, out):
    def sampler_file(name: str, *samples: tuple[str, int], **changes) -> dict:
        return make_host_file(
            f"/dstat_{name}.csv",
            "\n".join(time + f",{value}" * 10 for time, value in samples),
            **changes,
        )

    other_host = sampler_file("c", ("2024-01-01 00:00:00", 7), host_name="host2")
    own_host = sampler_file("a", ("2024-01-01 00:00:00", 1), ("2024-01-20 00:00:00", 5))
    folder = data_folder(host_files=[own_host, other_host])
    streams.stream_host_metrics(spark, folder, output_dir=out)
    files_before = set(Path(out, "table").rglob("bucket_day=2024-01-20/*"))

    data_folder(
        host_files=[
            sampler_file("b", ("2024-01-01 00:04:59", 3), ("2024-01-01 00:00:00", 1))
        ]
    )
    buckets = streams.stream_host_metrics(spark, folder, output_dir=out)
    assert_same_rows(
        buckets.select("sample_count", "cpu_usr").collect(),
        [(2, 2.0), (1, 5.0), (1, 7.0)],
    )
    assert spark.read.parquet(f"{out}/table", recursiveFileLookup=True).count() == 4
    assert (
        files_before
        and set(Path(out, "table").rglob("bucket_day=2024-01-20/*")) == files_before
    )


def test_the_files_of_a_day_stay_few_and_a_settled_day_takes_a_late_sample(
    spark, monkeypatch, settings, out
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("fleetlens.sinks.layers._GRACE_COMMITS", 1)
    feed = HostMetricBuckets(spark, out, timedelta(minutes=5), settle_after=2)
    most_files = 0

    def deliver(time: str, value: int) -> None:
        file = make_host_file("/dstat_1.csv", time + f",{value}" * 10)
        feed.apply(feed.prepare(spark.createDataFrame(pa.Table.from_pylist([file]))))

    for hour in range(18):
        deliver(f"2024-01-01 {hour:02}:00:00", 1)
        most_files = max(most_files, len(list(Path(out, "table").rglob("*.parquet"))))
    assert most_files <= 10

    for hour in range(2):
        deliver(f"2024-01-02 {hour:02}:00:00", 1)
    first_day = feed.buckets.read(reach=Reach(frozenset(["2024-01-01"]), "true"))
    assert len(first_day.inputFiles()) == 1 and "Exchange" not in get_physical_plan(
        first_day
    )

    deliver("2024-01-01 03:04:00", 5)
    assert_same_rows(
        feed.read().select("sample_count", "cpu_usr").collect(),
        [(1, 1.0)] * 19 + [(2, 3.0)],
    )


def test_pages_without_a_key_are_set_aside(spark, data_folder, out):
    pages = {
        "/a.html": "<title>DB: a, Inst: b, Snaps: 1-2</title>",
        "/b.html": "<title>Hi</title>",
        "/c.html": None,
    }
    folder = data_folder(
        host_files=[make_host_file(path, text) for path, text in pages.items()]
    )
    index = streams.stream_report_index(spark, folder, output_dir=out)
    assert [row.report_key for row in index.collect()] == ["a_b_1-2"]
    assert {
        row.file_path for row in ReportIndex(spark, out).unkeyed.read().collect()
    } == {"/b.html", "/c.html"}


def test_a_polling_stream_picks_up_files_that_land_while_it_runs(
    spark, data_folder, out
):
    seen = []

    def apply(batch):
        seen.append(batch.first().file_path)
        if len(seen) == 2:
            raise InterruptedError("stopped by the test")
        data_folder(host_files=[make_host_file("/second")])

    files = FleetTables(
        spark, data_folder(host_files=[make_host_file("/first")])
    ).stream("host_files")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_foreach_batch(files, apply, out, poll_seconds=0.2)
    assert seen == ["/first", "/second"]


def test_live_buckets_equal_the_batch_once_closed_and_then_ignore_late_samples(
    spark, awkward_dir, data_folder, out
):
    much_later = make_host_file("/dstat_later.csv", "2024-06-01 00:00:00" + ",0" * 10)
    folder = data_folder(host_files=[*read_rows(awkward_dir, "host_files"), much_later])
    streams.live_host_metrics(spark, folder, max_late_minutes=60, output_dir=out)

    data_folder(
        host_files=[
            make_host_file("/dstat_late.csv", "2024-01-06 00:00:01" + ",7" * 10)
        ]
    )
    buckets = streams.live_host_metrics(
        spark, folder, max_late_minutes=60, output_dir=out
    )
    assert_same_rows(
        buckets.collect(), host_metric_buckets(spark, awkward_dir).collect()
    )


def test_live_deltas_equal_the_exact_ones_when_nothing_is_late(spark, awkward_dir):
    deltas = streams.live_counter_deltas(spark, awkward_dir, max_late_minutes=60)
    assert_matches_sql(deltas, awkward_dir, definition("stream_counter_deltas"))
