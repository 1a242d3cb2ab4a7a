"""The stored price history of stays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import null_aware_hash
from fleetlens.operators.stays import build_price_history
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.storage import materialize, release

_SCHEMA = """
    stay_id bigint, start_date date, end_date date, service_id bigint, tariff_id bigint,
    rate decimal(18, 2), price decimal(18, 2), is_current int,
    inserted_at timestamp_ntz, updated_at timestamp_ntz, inserted_by string, updated_by string"""
_LOAD_TIME_COLUMNS = ("inserted_at", "updated_at")


class StayHistory:
    """Price history table, keyed on all columns because a segment can have multiple rows.

    ``merged`` stores a digest of each stay's intervals as of the last merge. Comparing digests detects changes to
    the stay itself, a tariff or a service of any date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/table", _SCHEMA)
        self._merged = KeyedTable(
            spark, f"{folder}/merged", "stay_id bigint, digest bigint", ["stay_id"]
        )

    def merge(self, intervals: DataFrame, load_time: datetime) -> DataFrame:
        """Sync the table with the history built from ``intervals``, and return a change summary per stay.

        ``intervals`` must be deduplicated and complete. Only changed stays are rebuilt and only rows that differ are
        written, so unchanged rows keep their load time.
        """
        digests = intervals.groupBy("stay_id").agg(
            F.bit_xor(null_aware_hash(*intervals.columns)).alias("digest")
        )
        joined_digests = digests.join(
            self._merged.read().withColumnRenamed("digest", "merged"), "stay_id", "full"
        )
        changed_stays = materialize(
            joined_digests.where("(digest = merged) IS NOT TRUE")
        )
        changed_ids = changed_stays.select("stay_id")
        rebuilt_history = build_price_history(
            lookup_join(intervals, changed_ids, ["stay_id"], "left_semi"), load_time
        )
        changes = materialize(
            rebuilt_history.withColumn("change", F.lit(1))
            .unionByName(self.table.read(changed_ids).withColumn("change", F.lit(-1)))
            .groupBy(
                [name for name in self.table.columns if name not in _LOAD_TIME_COLUMNS]
            )
            .agg(
                F.sum("change").alias("change"),
                *[F.min(name).alias(name) for name in _LOAD_TIME_COLUMNS],
            )
            .where("change != 0")
        )
        previous_history = self.table.read()
        # Clear the digests before writing the rows, so any later merge reprocesses these stays if this one fails.
        self._merged.upsert(
            changed_ids.withColumn("digest", F.lit(None).cast("bigint"))
        )
        self.table.upsert(changes, delete_when=F.col("change") < 0)
        self._merged.upsert(changed_stays, delete_when=F.isnull("digest"))
        release(changed_stays)
        return _summarize_changes(previous_history, changes)


def _summarize_changes(previous_history: DataFrame, changes: DataFrame) -> DataFrame:
    change_kind_expr = """CASE WHEN rows_before = 0 THEN 'inserted'
        WHEN rows_added + rows_removed = 0 THEN 'unchanged' ELSE 'updated' END AS change_kind"""
    return (
        previous_history.selectExpr("stay_id", "0 AS change")
        .union(changes.select("stay_id", "change"))
        .groupBy("stay_id")
        .agg(
            F.expr("count_if(change = 0) AS rows_before"),
            F.expr("count_if(change > 0) AS rows_added"),
            F.expr("count_if(change < 0) AS rows_removed"),
        )
        .withColumn("rows_after", F.expr("rows_before + rows_added - rows_removed"))
        .where("rows_after > 0")
        .selectExpr(
            "stay_id",
            change_kind_expr,
            "rows_before",
            "rows_after",
            "rows_added",
            "rows_removed",
        )
    )
