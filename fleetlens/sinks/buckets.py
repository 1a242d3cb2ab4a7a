"""Partitioning by database, key or day, so that a batch reads and writes only the partitions it needs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import BUCKET
from fleetlens.storage import list_child_names, make_folder


class Reach(NamedTuple):
    """The partitions a batch can touch (``parts``) and a predicate that can be pushed down to Parquet (``bounds``)."""

    parts: frozenset[str]
    bounds: Column | str


@dataclass(frozen=True, eq=False)
class PartitionScheme:
    """Partitions a table into ``<name>=<value>`` folders. The partition value depends only on a row's key."""

    name: str
    value: Column

    def gathered(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows for writing.

        A small partition is written by one task and a large one by many. Sorting makes data skipping effective.
        """
        rebalanced_df = df.withColumn(self.name, self.value).hint(
            "rebalance", self.name
        )
        return rebalanced_df.sortWithinPartitions(self.name, *sort_columns)


def make_hash_partition_scheme(
    spark: SparkSession, folder: str, name: str, column: str
) -> PartitionScheme:
    """Create a scheme that hash-partitions on one column.

    The first run in ``folder`` fixes the bucket count at its ``spark.sql.shuffle.partitions`` setting.
    """
    marker_path = f"{folder}/_buckets"
    if not list_child_names(spark, marker_path):
        make_folder(
            spark, f"{marker_path}/{spark.conf.get('spark.sql.shuffle.partitions')}"
        )
    return PartitionScheme(
        name,
        F.pmod(F.xxhash64(column), F.lit(int(list_child_names(spark, marker_path)[0]))),
    )


class DatabaseBuckets(PartitionScheme):
    """Hash partitioning on ``dbid``, shared by all tables of a job."""

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Return the bucketing scheme for the tables in a job's folder."""
        return cls(
            BUCKET, make_hash_partition_scheme(spark, folder, BUCKET, "dbid").value
        )

    def reach(self, df: DataFrame, snapshots_around: int | None = None) -> Reach:
        """Return the pruning scope that covers the databases in ``df``.

        If ``snapshots_around`` is set, the scope is also limited to the ``snap_id`` range of ``df``, widened by that
        many ids on each side. Collects one row per bucket to the driver.
        """
        margins = (
            {"dbid": 0}
            if snapshots_around is None
            else {"dbid": 0, "snap_id": snapshots_around}
        )
        range_exprs = [
            F.array(F.min(name), F.max(name)).alias(name) for name in margins
        ]
        bucket_ranges = df.groupBy(self.value.alias(BUCKET)).agg(*range_exprs).collect()
        if not bucket_ranges:
            return Reach(frozenset(), "false")
        lower, upper = (
            {name: agg(agg(row[name]) for row in bucket_ranges) for name in margins}
            for agg in (min, max)
        )
        predicates = [
            f"{name} BETWEEN {lower[name] - pad} AND {upper[name] + pad}"
            for name, pad in margins.items()
        ]
        return Reach(
            frozenset(str(row[BUCKET]) for row in bucket_ranges),
            " AND ".join(predicates),
        )
