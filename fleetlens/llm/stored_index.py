"""A persistent nearest-neighbour index that supports incremental updates without retraining.

The index directory contains ``entries`` (a keyed table), ``routers`` (the partition tree) and ``state`` (the
calibrated probe threshold). The state is written last as a commit marker, so a directory without it has no index yet.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.nearest_neighbours import (
    IndexSettings,
    VectorIndex,
    calibrate,
    learn_partitions,
    deduplicate_vectors,
)
from fleetlens.llm.partition_tree import PartitionTree
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.storage import (
    OwnedPath,
    list_child_names,
    materialize,
    read_bytes,
    release,
)


class StoredIndex:
    """An index stored in ``folder``, with one vector per id. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def is_new(self) -> bool:
        """Return True if no vectors have been indexed yet."""
        return not self._state_names()

    def update(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        """Upsert ``vectors`` by ``vec_id``, and delete the ids that arrive without a valid vector.

        The first batch with valid vectors trains the partition tree and fixes the ``settings``. Later batches are
        routed by the same classifiers, and only their rows are written. The probe threshold is then recalibrated on
        all entries, so data drift widens the search instead of lowering its recall.

        Vectors are read as in ``build_index``, keeping the smallest vector for each duplicate id. Empty input is a
        no-op, and an interrupted update can be completed by rerunning it.
        """
        updates = materialize(deduplicate_vectors(vectors))
        if not self.is_new():
            state = self._state()
            settings = IndexSettings(**state["settings"])
            tree = self._tree(state)
            routed = tree.route(updates)
            superseded_ids = (
                vectors.select(F.col("vec_id").cast("long").alias("id"))
                .dropna()
                .distinct()
            )
        elif updates.isEmpty():
            release(updates)
            return
        else:
            state = {
                "settings": asdict(settings),
                "routers": len(
                    list_child_names(self._spark, f"{self._folder}/routers")
                ),
            }
            tree, routed = learn_partitions(updates, updates.count(), settings)
            tree.save(self._spark, f"{self._folder}/routers/{state['routers']}")
            # Entries left by an interrupted first update are stale because different classifiers routed them.
            superseded_ids = self._entries().read().select("id")
        deleted_ids = lookup_join(
            superseded_ids, updates.select("id"), ["id"], "left_anti"
        )
        entries = self._entries()
        entries.upsert(
            _cast_vectors_to_double(routed).unionByName(
                deleted_ids, allowMissingColumns=True
            ),
            delete_when=F.isnull("vector"),
        )
        release(updates, routed)
        self._measure(state, entries.read(), tree, settings)

    def open(self) -> VectorIndex:
        """Load the current index for use with ``search``."""
        if self.is_new():
            raise FileNotFoundError(f"No vectors have been indexed in {self._folder}.")
        state = self._state()
        return VectorIndex(
            self._entries().read(), self._tree(state), **state["measured"]
        )

    def _measure(
        self,
        state: dict,
        entries: DataFrame,
        tree: PartitionTree,
        settings: IndexSettings,
    ) -> None:
        index = calibrate(entries, entries.count(), tree, settings)
        metrics = {
            name: getattr(index, name)
            for name in ("mean_partition_rows", "neighbours", "most_doubt", "recall")
        }
        version = 1 + max((int(name[:9]) for name in self._state_names()), default=0)
        state_file = OwnedPath(self._spark, f"{self._folder}/state/{version:09d}.json")
        state_file.write_whole(json.dumps(state | {"measured": metrics}).encode())

    def _entries(self) -> KeyedTable:
        schema = "id long, vector array<double>, partition long"
        return KeyedTable(self._spark, f"{self._folder}/entries", schema, ["id"])

    def _tree(self, state: dict) -> PartitionTree:
        folder = f"{self._folder}/routers/{state['routers']}"
        return PartitionTree.load(
            self._spark, folder, state["settings"]["partition_rows"]
        )

    def _state(self) -> dict:
        return json.loads(
            read_bytes(self._spark, f"{self._folder}/state/{self._state_names()[-1]}")
        )

    def _state_names(self) -> list[str]:
        return [
            name
            for name in list_child_names(self._spark, f"{self._folder}/state")
            if name.endswith(".json")
        ]


def _cast_vectors_to_double(df: DataFrame) -> DataFrame:
    """Cast vectors to double, which is lossless for both single- and double-precision input batches."""
    return df.select("id", F.col("vector").cast("array<double>"), "partition")
