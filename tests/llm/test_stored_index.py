"""Test the persisted vector index against brute-force search, reopening it after each update."""

from pathlib import Path

import numpy as np
import pytest

from fleetlens.llm.__main__ import main
from fleetlens.llm.nearest_neighbours import IndexSettings, search
from fleetlens.llm.router import Router
from fleetlens.llm.stored_index import StoredIndex
from tests.compare import assert_same_rows
from tests.llm.test_nearest_neighbours import (
    brute_force_neighbours,
    generate_clustered_vectors,
    recall,
)


@pytest.fixture
def vectors(spark):
    return lambda rows, dtype="double": spark.createDataFrame(
        rows, f"vec_id long, embedding array<{dtype}>"
    )


def test_router_serialization_round_trip_preserves_scores():
    points = generate_clustered_vectors(200, 4)
    router = Router.fit(points, 4, 5, 0.1)
    assert np.array_equal(
        Router.from_bytes(router.to_bytes()).doubts(points), router.doubts(points)
    )


def test_indexes_out_of_distribution_vectors_without_retraining_or_rewriting_existing_data(
    spark, vectors, out
):
    initial_rows = list(enumerate(generate_clustered_vectors(900, 30).tolist()))
    new_rows = list(enumerate(generate_clustered_vectors(600, 20, 1).tolist(), 900))
    StoredIndex(spark, out).update(
        vectors(initial_rows), IndexSettings(partitions=4, partition_rows=200)
    )
    initial_files = set(Path(out).rglob("*.parquet"))
    StoredIndex(spark, out).update(vectors(new_rows))

    index = StoredIndex(spark, out).open()
    rows = initial_rows + new_rows
    assert index.tree.levels and len(list(Path(out).rglob("root.npz"))) == 1
    assert spark.read.parquet(
        *map(str, set(Path(out).rglob("*.parquet")) - initial_files)
    ).count() == len(new_rows)
    assert (
        recall(
            search(index, vectors(rows[::10])).collect(),
            brute_force_neighbours(rows, rows[::10]),
        )
        > 0.93
    )


def test_batches_upsert_and_delete_vectors_regardless_of_precision(
    spark, vectors, tmp_path, out
):
    batches = {
        "float": [(0, [1.0, 0.5]), (1, [2.0]), (2, [3.0]), (2, [3.0]), (None, [1.0])],
        "double": [
            (1, [0.1, 9.0]),
            (2, None),
            (3, [4.1]),
            (3, [5.0]),
            (3, None),
            (4, [0.0]),
            (None, None),
        ],
    }
    for dtype, rows in batches.items():
        conflicting_columns_df = vectors(rows, dtype).selectExpr(
            "*", "'extra' AS id", "'extra' AS partition"
        )
        conflicting_columns_df.write.parquet(
            str(tmp_path / dtype / "embeddings.parquet")
        )
        main(["indexed_neighbours", str(tmp_path / dtype), out])
    stored_rows = [(0, [1.0, 0.5]), (1, [0.1, 9.0]), (3, [4.1])]
    assert_same_rows(
        spark.read.parquet(f"{out}/table").collect(),
        brute_force_neighbours(stored_rows, stored_rows[1:]),
    )


def test_empty_or_interrupted_first_update_does_not_create_index(
    spark, vectors, monkeypatch, out
):
    def raise_interrupted(*_):
        raise InterruptedError

    stored_index = StoredIndex(spark, out)
    stored_index.update(vectors([]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("fleetlens.llm.stored_index.calibrate", raise_interrupted)
        stored_index.update(vectors([(0, [1.0]), (1, [2.0])]))
    with pytest.raises(FileNotFoundError):
        stored_index.open()
    stored_index.update(vectors([(1, [3.0])]))
    assert stored_index.open().entries.select("id", "vector").collect() == [(1, [3.0])]
