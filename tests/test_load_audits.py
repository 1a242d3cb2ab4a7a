"""Tests for audits of records lost or overwritten during loads."""

from pyspark.sql import functions as F
from fleetlens.operators.revisions import find_corrections
from fleetlens.primitives.series import BLOCK_SIZE


def test_find_corrections_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = spark.range(40 * BLOCK_SIZE).selectExpr(
        "'hot' AS key", "id div 2 AS value", "id"
    )
    partition_sizes = (
        find_corrections(records, ["key"], ["value"], ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_sizes.collect()]
    assert sum(counts) == 20 * BLOCK_SIZE - 1 and max(counts) < sum(counts) / 3
