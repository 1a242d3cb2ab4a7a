"""Upserts by primary key on plain Parquet."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.append_tables import scan_parquet
from fleetlens.sinks.buckets import PartitionScheme, Reach, make_hash_partition_scheme
from fleetlens.sinks.layers import Layer, LayeredFolder


class KeyedTable:
    """A merge-on-read table with one row per key, in which each partition has its own delta layers.

    An upsert is atomic and writes only the incoming rows, as a new layer in each affected partition. For each key, the
    row with the highest values in the ``precedence`` columns, if any, is kept; ties go to the latest upsert.

    A partition with more than ``compact_after`` layers has its newest layers compacted. An older layer is included only
    once the newer ones reach half its size, so a row is rewritten a logarithmic number of times, and never because of
    changes to another partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] | None = None,
        *,
        precedence: Sequence[str] = (),
        parts: PartitionScheme | None = None,
        compact_after: int = 8,
        settle_after: int | None = None,
    ) -> None:
        """``key`` defaults to all columns, and ``parts`` to hash partitioning on the first key column.

        If ``settle_after`` is set, a partition left unchanged for that many writes is compacted into a single layer,
        which can be read without a join. The partition still accepts later upserts.
        """
        self._spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version int, _deleted boolean"
        )
        self.columns = self._stored_schema.names[:-2]
        self.key = list(key or self.columns)
        self._precedence = list(precedence)
        self.parts = parts or make_hash_partition_scheme(
            spark, path, "key_bucket", self.key[0]
        )
        self._compact_after = compact_after
        self._settle_after = settle_after
        self._folder = LayeredFolder(spark, path, self.parts.name)

    def read(
        self, keys_df: DataFrame | None = None, reach: Reach | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to ``reach`` and semi-joined to ``keys_df`` on its (key) columns."""

        def read_layers(layers: Sequence[Layer]) -> DataFrame:
            df = (
                self._scan(layers)
                if reach is None
                else self._scan(layers).where(reach.bounds)
            )
            return (
                df
                if keys_df is None
                else lookup_join(df, keys_df, keys_df.columns, "left_semi")
            )

        stacks = [
            stack
            for partition, stack in self._folder.stacks().items()
            if reach is None or partition in reach.parts
        ]
        current_df = read_layers([stack[0] for stack in stacks if len(stack) == 1])
        if delta_layers := [layer for stack in stacks for layer in stack[1:]]:
            base_layers = [stack[0] for stack in stacks if len(stack) > 1]
            base_df = read_layers(base_layers)
            delta_df = read_layers(delta_layers)
            # While the deltas are small, Spark broadcasts their keys and avoids shuffling the base layers.
            unchanged_df = lookup_join(
                base_df, delta_df, self.key, "left_anti", nulls_match=True
            )
            if self._precedence:
                delta_df = self._winners(
                    delta_df.union(
                        lookup_join(
                            base_df, delta_df, self.key, "left_semi", nulls_match=True
                        )
                    )
                )
            elif len(delta_layers) > len(base_layers):
                delta_df = self._winners(delta_df)
            current_df = current_df.union(unchanged_df).union(delta_df)
        return current_df.where("NOT _deleted").select(self.columns)

    def upsert(self, df: DataFrame, *, delete_when: Column | None = None) -> None:
        """Upsert ``df``, whose keys must be unique. Rows that match ``delete_when`` are deleted instead."""
        self.prepare(df, delete_when=delete_when)()

    def prepare(
        self, df: DataFrame, *, delete_when: Column | None = None
    ) -> Callable[[], None]:
        """Write the data files for an upsert and return a lightweight callback that commits it.

        This lets a job write several tables concurrently and still commit them in a specific order.
        """
        version = self._folder.next_number()
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        versioned_df = df.select(
            *self.columns,
            F.lit(version).alias("_version"),
            is_deleted.alias("_deleted"),
        )
        return partial(self._commit, version, self._write(versioned_df, version))

    def compact(self) -> None:
        """Compact each partition into a single layer."""
        self._merge(
            [stack for stack in self._folder.stacks().values() if len(stack) > 1], []
        )

    def is_new(self) -> bool:
        """Return True if no upsert has been committed yet."""
        return self._folder.is_new()

    def stored_parts(self) -> list[str]:
        """List the partitions with at least one layer, from which a reader can build a pruning scope."""
        return sorted(self._folder.stacks())

    def superseded(self) -> list[str]:
        """List obsolete paths that new readers ignore and the table's owner may delete.

        A run only cleans up files that it wrote itself.
        """
        return self._folder.superseded()

    def _commit(self, version: int, layers: Sequence[Layer]) -> None:
        self._folder.commit(version, layers)
        full_stacks, partial_stacks = [], []
        for stack in self._folder.stacks().values():
            if (
                self._settle_after
                and len(stack) > 1
                and version - stack[-1].number >= self._settle_after
            ):
                full_stacks.append(stack)
            elif len(stack) > self._compact_after:
                num_retained = _layers_to_keep(stack)
                (partial_stacks if num_retained else full_stacks).append(
                    stack[num_retained:]
                )
        self._merge(full_stacks, partial_stacks)

    def _merge(
        self,
        full_stacks: Sequence[Sequence[Layer]],
        partial_stacks: Sequence[Sequence[Layer]],
    ) -> None:
        """Compact each stack into one layer. Partial compactions must keep tombstones because older layers remain."""
        if full_stacks or partial_stacks:
            full_layers, partial_layers = (
                [layer for stack in stacks for layer in stack]
                for stacks in (full_stacks, partial_stacks)
            )
            live_df = self._winners(self._scan(full_layers)).where("NOT _deleted")
            version = self._folder.next_number()
            compacted_layers = self._write(
                live_df.union(self._winners(self._scan(partial_layers))), version
            )
            self._folder.commit(version, compacted_layers, full_layers + partial_layers)

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.columns if name not in self.key + self._precedence
        ]
        latest_row = F.max(
            F.struct(*self._precedence, "_version", "_deleted", *value_columns)
        ).alias("_winner")
        return (
            df.groupBy(self.key)
            .agg(latest_row)
            .select(*self.key, "_winner.*")
            .select(self._stored_schema.names)
        )

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        return scan_parquet(
            self._spark,
            [self._folder.folder_of(layer) for layer in layers],
            self._stored_schema,
        )

    def _write(self, df: DataFrame, version: int) -> list[Layer]:
        return self._folder.write(self.parts.gathered(df, self.key).write, version)


def _layers_to_keep(stack: Sequence[Layer]) -> int:
    """Count the oldest layers to exclude from compaction, each over twice the size of all newer layers combined.

    The two newest layers are always compacted.
    """
    sizes = [layer.size_bytes for layer in stack]
    return next(
        (i for i, size in enumerate(sizes[:-2]) if size <= 2 * sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
