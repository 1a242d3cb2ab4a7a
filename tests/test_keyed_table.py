"""Tests for KeyedTable against a reference dictionary, including compaction and crash recovery."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.sinks.buckets import PartitionScheme, Reach
from fleetlens.sinks.keyed_table import KeyedTable, _layers_to_keep
from fleetlens.sinks.layers import Layer, LayeredFolder
from fleetlens.storage import OwnedPath, move_file
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan, task_totals

SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    arrow_schema = pa.schema({"key": pa.string(), "value": pa.int32()})
    return lambda *rows: spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=arrow_schema)
    )


@pytest.fixture
def by_initial(spark) -> PartitionScheme:
    return PartitionScheme("initial", F.substring("key", 1, 1))


def test_latest_upsert_or_delete_wins_across_compactions(spark, pairs, out):
    table = KeyedTable(spark, out, SCHEMA, ["key"], compact_after=2)
    assert table.is_new() and table.read().isEmpty()
    table.upsert(pairs(("a", 9), ("b", 9), (None, 9)))
    table.upsert(pairs(("a", None), ("b", -1)), delete_when=F.col("value") < 0)
    assert_same_rows(table.read().collect(), [("a", None), (None, 9)])

    table.upsert(pairs((None, 1)))
    table.upsert(pairs(("b", 2)))
    assert_same_rows(table.read().collect(), [("a", None), ("b", 2), (None, 1)])
    assert table.read(pairs(("b", 0)).select("key")).collect() == [("b", 2)]

    superseded = {
        file for path in table.superseded() for file in Path(path).rglob("*.parquet")
    }
    active = {Path(file.removeprefix("file:")) for file in table.read().inputFiles()}
    assert (
        superseded
        and not superseded & active
        and superseded | active == set(Path(out).rglob("*.parquet"))
    )


def test_upserts_do_not_rewrite_other_partitions_or_large_base_layer(
    spark, pairs, by_initial, out
):
    table = KeyedTable(spark, out, SCHEMA, ["key"], parts=by_initial, compact_after=3)
    rng = Random(2)
    expected = {f"{prefix}{i}": i for prefix in "ab" for i in range(5000)}
    table.upsert(pairs(*expected.items()))
    base_files = set(table.read().inputFiles())
    for _ in range(12):
        changes = {
            f"a{rng.randrange(4990, 5010)}": rng.randrange(-5, 9) for _ in range(4)
        }
        table.upsert(pairs(*changes.items()), delete_when=F.col("value") < 0)
        expected |= changes

    current = table.read()
    assert dict(current.collect()) == {
        key: value for key, value in expected.items() if value >= 0
    }
    assert base_files < set(current.inputFiles()) and len(current.inputFiles()) <= 4
    assert len(list(Path(out).rglob("initial=b/*.parquet"))) == 1
    assert "BroadcastHashJoin" in get_physical_plan(
        current
    ) and "SortMergeJoin" not in get_physical_plan(current)
    assert "Exchange" not in get_physical_plan(
        table.read(reach=Reach(frozenset("b"), "true"))
    )


def test_write_amplification_is_bounded_over_many_upserts():
    layers, bytes_rewritten = [], 0
    for layer_no in range(1000):
        layers.append(Layer(layer_no, "a", 1))
        if len(layers) > 8:
            keep_count = _layers_to_keep(layers)
            layers[keep_count:] = [
                Layer(
                    layer_no,
                    "a",
                    sum(layer.size_bytes for layer in layers[keep_count:]),
                )
            ]
            bytes_rewritten += layers[-1].size_bytes
        assert len(layers) <= 8
    assert bytes_rewritten < 8 * 1000


def test_compaction_preserves_precedence(spark, pairs, out):
    table = KeyedTable(
        spark, out, SCHEMA, ["key"], precedence=["value"], compact_after=2
    )
    for value in (5, 9, 1, 7):
        table.upsert(pairs(("a", value)))
    assert table.read().collect() == [("a", 9)]


def test_precedence_resolution_shuffles_only_changed_keys(
    spark, pairs, by_initial, out
):
    table = KeyedTable(
        spark, out, SCHEMA, ["key"], precedence=["value"], parts=by_initial
    )
    existing = {f"a{i}": 5 for i in range(1000)}
    table.upsert(pairs(*existing.items()))
    table.upsert(pairs(("a1", 9), ("a2", 1), ("another", 1)))
    with task_totals(spark) as metrics:
        assert sorted(table.read().collect()) == sorted(
            (existing | {"a1": 9, "another": 1}).items()
        )
    assert metrics["shuffled"] < 10


def test_crash_before_manifest_commit_leaves_table_unchanged(
    spark, pairs, by_initial, monkeypatch, out
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, out, SCHEMA, ["key"], parts=by_initial)

    def simulate_crash(*_):
        raise InterruptedError

    open_table().upsert(pairs(("a1", 1), ("a2", 1), ("b", 1)))
    open_table().upsert(pairs(("a1", 2), ("b", -1)), delete_when=F.col("value") < 0)
    for write in (KeyedTable.compact, lambda table: table.upsert(pairs(("a2", 3)))):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(LayeredFolder, "commit", simulate_crash)
            write(open_table())
        assert sorted(open_table().read().collect()) == [("a1", 2), ("a2", 1)]

    open_table().compact()
    open_table().upsert(pairs(("c", 4)))
    assert sorted(open_table().read().collect()) == [("a1", 2), ("a2", 1), ("c", 4)]
    assert len(open_table().read().inputFiles()) == 2


def test_cleanup_removes_only_superseded_layers_from_current_run(
    spark, pairs, monkeypatch, out
):
    monkeypatch.setattr("fleetlens.sinks.layers._GRACE_COMMITS", 1)
    KeyedTable(spark, out, SCHEMA, ["key"]).upsert(pairs(("a", 0)))
    previous_run_paths = set(Path(out).rglob("*"))
    table = KeyedTable(spark, out, SCHEMA, ["key"], compact_after=1)
    for value in range(1, 5):
        table.upsert(pairs(("a", value)))
    assert table.read().collect() == [("a", 4)]
    assert (
        previous_run_paths < set(Path(out).rglob("*"))
        and len(list(Path(out).rglob("*.parquet"))) == 4
    )


def test_owned_path_and_move_file_reject_existing_target(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        OwnedPath(spark, str(tmp_path / "a"))
    with pytest.raises(OSError, match="Cannot move"):
        move_file(spark, str(tmp_path / "a"), str(tmp_path / "b"))
