"""A persistent, range-encoded set of snapshot ids per series, whose size scales with its gaps rather than its ids."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.buckets import DatabaseBuckets, Reach
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.schemas import INSTANCE_KEY

# Each row covers 2**12 ids, which bounds the row size however long or fragmented a series is.
_BLOCK_EXPR = "shiftright(snap_id, 12) AS block"


class IdRanges:
    """Stores half-open id ranges ``[firsts[i], stops[i])`` by instance and ``series_cols``.

    A single id is the range ``[id, id + 1)``. Adjacent ranges are merged by dropping their shared boundary from both
    arrays.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        series_cols: Sequence[str],
        buckets: DatabaseBuckets,
    ) -> None:
        fields = [
            "dbid bigint, instance_number int, block bigint",
            *[f"{name} string" for name in series_cols],
        ]
        schema = f"{', '.join(fields)}, firsts array<bigint>, stops array<bigint>"
        self.table = KeyedTable(
            spark, path, schema, [*INSTANCE_KEY, "block", *series_cols], parts=buckets
        )

    def marked(self, df: DataFrame, flag_col: str, scope: Reach) -> DataFrame:
        """Add ``flag_col``, indicating whether each row's ``snap_id`` is in the set. Rows must be within ``scope``."""
        if self.table.is_new():
            return df.withColumn(flag_col, F.lit(False))
        start_count, stop_count = (
            f"size(filter({bounds_col}, bound -> bound <= snap_id))"
            for bounds_col in ("firsts", "stops")
        )
        joined = lookup_join(
            df.selectExpr("*", _BLOCK_EXPR), self._stored(scope), self.table.key, "left"
        )
        return joined.selectExpr(
            *df.columns, f"({start_count} > {stop_count}) IS TRUE AS {flag_col}"
        )

    def prepare(self, df: DataFrame, scope: Reach) -> Callable[[], None]:
        """Stage the ids in ``df`` and return a commit callback. Rows must be distinct and not already in the set."""
        key_cols = self.table.key
        new_ranges = df.selectExpr("*", _BLOCK_EXPR).selectExpr(
            *key_cols, "array(snap_id) AS firsts", "array(snap_id + 1) AS stops"
        )
        existing_ranges = lookup_join(
            self._stored(scope),
            new_ranges.select(key_cols).distinct(),
            key_cols,
            "left_semi",
        )
        starts, stops = (
            F.flatten(F.collect_list(bounds_col)) for bounds_col in ("firsts", "stops")
        )
        merged = (
            new_ranges.unionByName(existing_ranges)
            .groupBy(key_cols)
            .agg(
                F.sort_array(F.array_except(starts, stops)).alias("firsts"),
                F.sort_array(F.array_except(stops, starts)).alias("stops"),
            )
        )
        return self.table.prepare(merged)

    def _stored(self, scope: Reach) -> DataFrame:
        return self.table.read(reach=scope._replace(bounds="true"))
