"""Tests that loads and upserts are order-independent, idempotent and safe to retry after a failure."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from fleetlens.plans.definitions import definition
from fleetlens.plans.workload import counter_deltas
from fleetlens.sinks.append_tables import AppendTable, DayPartitionedTable
from fleetlens.sources.tables import FleetTables
from fleetlens.storage import materialize, release, shared_folder
from fleetlens.stores.result_tables import RedoTable, VcpuTable, split_by_arrival_time
from tests.compare import assert_same_rows
from tests.data import (
    START,
    make_cpu_counters,
    make_host_file,
    make_instance_run,
    snapshot,
)


def test_day_partitioned_table_reads_only_requested_partitions(spark, out):
    rows = [(date(2024, 1, 30) + timedelta(days=i), None) for i in range(4)]
    table = DayPartitionedTable(spark, out, "day date, value int", "day")
    for batch in (rows[:3], rows[1:]):
        batch_df = spark.createDataFrame(batch, table.schema)
        table.append_new(batch_df, table.stored_days_in(batch_df))
    assert_same_rows(table.read().collect(), rows)
    single_day_df = table.read([date(2024, 2, 1)])
    assert single_day_df.collect() == [rows[2]] and len(single_day_df.inputFiles()) == 1
    assert table.read([]).isEmpty()


def test_scratch_tables_use_shared_dir_and_require_checkpoint_dir_on_cluster(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_only_scratch_tables_can_be_released(spark, sample_dir):
    scratch_df = materialize(spark.range(3))
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
    assert scratch_dir.exists()
    release(scratch_df)
    assert not scratch_dir.exists()
    with pytest.raises(KeyError):
        release(FleetTables(spark, sample_dir)["counters"])


@pytest.mark.parametrize("count", [1, 2, 50])
def test_batches_contain_each_row_exactly_once(spark, awkward_dir, count):
    snapshots_df = FleetTables(spark, awkward_dir)["db_snapshots"]
    batch_sizes = [
        batch_df.count()
        for batch_df in split_by_arrival_time(snapshots_df, "received_at", count)
    ]
    assert sum(batch_sizes) == snapshots_df.count()
    assert min(count, 2) <= len(batch_sizes) <= count


def test_late_primary_key_conflict_retracts_published_row(spark, data_folder, out):
    data_dir = data_folder(
        db_snapshots=[
            snapshot(i, dbid=dbid)
            for dbid, max_snap_id in ((1, 3), (2, 2), (3, 2))
            for i in range(1, max_snap_id + 1)
        ],
        db_instances=[
            make_instance_run(dbid=1),
            make_instance_run(dbid=2),
            make_instance_run(dbid=3, host_name="h" * 26),
        ],
        counters=[row for i in (1, 2, 3) for row in make_cpu_counters(i, 3600 * i)],
    )
    tables = FleetTables(spark, data_dir)
    vcpu_table = VcpuTable(spark, out)
    published = []
    for batch_filter in (
        "dbid = 1",
        "dbid > 1 AND snap_id = 2",
        "dbid > 1 AND snap_id = 1",
    ):
        vcpu_table.apply(
            vcpu_table.prepare(
                tables["db_snapshots"].where(batch_filter), tables["counters"]
            ),
            tables["db_instances"],
        )
        published.append(
            {row.end_snap: row.vcpu for row in vcpu_table.table.read().collect()}
        )
    assert published == [{2: 1.1, 3: 1.1}, {2: 1.1, 3: 1.1}, {3: 1.1}]
    assert {
        row.dbid: row.reject_reason for row in vcpu_table.rejected.read().collect()
    } == {
        1: "primary key is not unique",
        2: "primary key is not unique",
        3: "host_name is over 25 characters",
    }


def test_latest_spool_file_takes_precedence_regardless_of_load_order(
    spark, data_folder, out
):
    spool_files = [
        make_host_file(
            "/z_old.lst",
            "h|1|5|DB|d|60|1\nh|2|5|DB|d|60|1\nh|2|5|DB|d|60|1048576\nh|x|5|DB|d|60|1",
        ),
        make_host_file(
            "/a_new.lst",
            " h | 01 |5|DB|d|60|524288\n|3|5|DB|d|60|1",
            mtime=START + timedelta(days=1),
        ),
    ]
    files_df = FleetTables(spark, data_folder(host_files=spool_files))["host_files"]
    redo_table = RedoTable(spark, out)
    for path in ("/a_new.lst", "/z_old.lst", "/z_old.lst"):
        redo_table.apply(files_df.where(F.col("file_path") == path))
    assert {row.end_snap: row.redo_mo_s for row in redo_table.read().collect()} == {
        1: 0.5,
        2: 1,
    }
    assert_same_rows(
        redo_table.rejected.read()
        .select("file_path", "line_no", "reject_reason")
        .collect(),
        [
            ("/z_old.lst", 4, "end_snap is unreadable"),
            ("/a_new.lst", 2, "host_name is missing"),
        ],
    )


def test_failed_append_commits_no_rows(spark, out):
    table = AppendTable(spark, out, "id bigint")
    with pytest.raises(PySparkException):
        table.append_new(
            spark.range(0, 8, 1, 4).selectExpr(
                "IF(id = 7, raise_error('stopped'), id) AS id"
            )
        )
    table.append_new(spark.range(8))
    assert_same_rows(table.read().collect(), spark.range(8).collect())


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, out):
    # Hadoop's output committer stages completed task output here until the whole job commits.
    spark.range(4).write.parquet(f"{out}/_temporary/0/task_202401010000_0001_m_000000")
    table = AppendTable(spark, out, "id bigint")
    table.append_new(spark.range(8))
    assert_same_rows(table.read().collect(), spark.range(8).collect())
