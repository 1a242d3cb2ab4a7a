"""Storage layout for a mutable table: versioned Parquet folders and a manifest that lists the live ones.

Each write creates one folder, with a subfolder for every partition it touches. Each subfolder is a *layer* of its
partition. Readers use only the latest manifest, which is written atomically, so a failed write leaves the table
unchanged.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from fleetlens.storage import OwnedPath, list_child_names, folder_sizes, read_bytes

# Replaced files are retained for this many further commits so that in-flight readers can finish.
_GRACE_COMMITS = 16


class Layer(NamedTuple):
    """The data that version ``number`` added to partition ``part``."""

    number: int
    part: str
    size_bytes: int


# The stack of layers in each partition, oldest first.
LayersByPartition = Mapping[str, Sequence[Layer]]


class LayeredFolder:
    """Manages the layers under ``path``, partitioned by ``partition_column``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str) -> None:
        self._spark = spark
        self._path = path
        self._part_column = partition_column
        self._own_folders: dict[int, OwnedPath] = {}
        self._own_commits: list[tuple[OwnedPath, set[Layer]]] = []

    def stacks(self) -> LayersByPartition:
        """Return each partition's live layers from the latest manifest."""
        names = self._manifest_names()
        manifest = (
            json.loads(read_bytes(self._spark, f"{self._path}/_manifests/{names[-1]}"))
            if names
            else {}
        )
        return {
            partition: [Layer(version, partition, size) for version, size in layers]
            for partition, layers in manifest.items()
        }

    def is_new(self) -> bool:
        """Return True if nothing has been committed yet."""
        return not self._manifest_names()

    def folder_of(self, layer: Layer) -> str:
        """Return the folder that holds a layer's files."""
        return f"{self._path}/{layer.number:09d}/{self._part_column}={layer.part}"

    def next_number(self) -> int:
        """Return a version number higher than that of any previous write, committed or not."""
        return 1 + max(
            (int(name[:9]) for name in self._folder_names() + self._manifest_names()),
            default=0,
        )

    def write(self, writer: DataFrameWriter, version: int) -> list[Layer]:
        """Write new layers. They are not visible to readers until committed."""
        folder = self._own_folders[version] = OwnedPath(
            self._spark, f"{self._path}/{version:09d}"
        )
        writer.partitionBy(self._part_column).parquet(folder.path)
        sizes = folder_sizes(self._spark, folder.path)
        if not sizes:
            self._own_folders.pop(version).remove()
        return [
            Layer(version, name.partition("=")[2], size) for name, size in sizes.items()
        ]

    def commit(
        self, version: int, added: Sequence[Layer], replaced: Sequence[Layer] = ()
    ) -> None:
        """Atomically publish a manifest for ``version`` with the ``added`` layers and without the ``replaced`` ones."""
        manifest: dict[str, list[tuple[int, int]]] = {}
        for layer in sorted(self._live().difference(replaced).union(added)):
            manifest.setdefault(layer.part, []).append((layer.number, layer.size_bytes))
        manifest_file = OwnedPath(
            self._spark, f"{self._path}/_manifests/{version:09d}.json"
        )
        manifest_file.write_whole(json.dumps(manifest).encode())
        self._own_commits.append((manifest_file, set(replaced)))
        if len(self._own_commits) > _GRACE_COMMITS:
            self._tidy(*self._own_commits.pop(0))

    def superseded(self) -> list[str]:
        """List the folders and manifests that new readers no longer use, for the table's owner to clean up."""
        manifests = self._manifest_names()
        live_paths = {self.folder_of(layer) for layer in self._live()}
        obsolete_paths = [f"{self._path}/_manifests/{name}" for name in manifests[:-1]]
        for folder in (
            f"{self._path}/{name}"
            for name in self._folder_names()
            if manifests and name < manifests[-1]
        ):
            layer_paths = {
                f"{folder}/{name}" for name in folder_sizes(self._spark, folder)
            }
            obsolete_paths += (
                sorted(layer_paths - live_paths)
                if layer_paths & live_paths
                else [folder]
            )
        return obsolete_paths

    def _tidy(self, manifest_file: OwnedPath, replaced: set[Layer]) -> None:
        """Delete an expired commit's manifest and the layers it replaced, to limit the file count in long runs.

        Only files written by this instance are deleted.
        """
        manifest_file.remove()
        for version in {layer.number for layer in replaced} & self._own_folders.keys():
            folder = self._own_folders[version]
            for layer in replaced:
                if layer.number == version:
                    folder.remove(f"{self._part_column}={layer.part}")
            if not any(
                "=" in name for name in list_child_names(self._spark, folder.path)
            ):
                self._own_folders.pop(version).remove()

    def _live(self) -> set[Layer]:
        return {layer for stack in self.stacks().values() for layer in stack}

    def _folder_names(self) -> list[str]:
        return [
            name for name in list_child_names(self._spark, self._path) if name.isdigit()
        ]

    def _manifest_names(self) -> list[str]:
        return [
            name
            for name in list_child_names(self._spark, f"{self._path}/_manifests")
            if name.endswith(".json")
        ]
