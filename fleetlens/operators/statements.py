"""SQL statement and execution plan metrics. The input statistics are already per-snapshot deltas."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MIB, MICROS_PER_SECOND, round_ratio
from fleetlens.operators.snapshots import with_snapshot_times
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.sources.schemas import SNAPSHOT_KEY

_ROW_KEY = [*SNAPSHOT_KEY, "sql_id", "plan_hash_value"]

# 2**14 registers give a standard error of 0.8% in about 8 KiB per sketch.
_SKETCH_LG_CONFIG_K = 14


def filter_statements(
    sql_stats: DataFrame, sql_id: str | None, instance_number: int | None = None
) -> DataFrame:
    """Filter the statistics by SQL ID and instance number; ``None`` disables that filter."""
    for column, value in (("sql_id", sql_id), ("instance_number", instance_number)):
        if value is not None:
            sql_stats = sql_stats.where(F.col(column) == value)
    return sql_stats


def build_execution_history(sql_stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the plan, optimizer cost and resource usage of each statement for each snapshot in which it ran."""
    return _join_snapshot_times(
        sql_stats.where("executions_delta > 0"), snapshots
    ).select(
        *_ROW_KEY,
        "optimizer_cost",
        "begin_time",
        "end_time",
        "executions",
        *[
            F.expr(f"{name}_delta AS {name}")
            for name in ("disk_reads", "sorts", "rows_processed", "cpu_time")
        ],
        _per_execution("elapsed_time_delta", unit=MICROS_PER_SECOND, places=0).alias(
            "secs_per_exec"
        ),
    )


def compute_work_per_execution(sql_stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute rows, disk reads, buffer gets and time per execution, by statement, plan and snapshot."""
    return _join_snapshot_times(sql_stats, snapshots).select(
        *_ROW_KEY,
        "sql_profile",
        "begin_time",
        "end_time",
        "executions",
        _per_execution("rows_processed_delta").alias("rows_per_exec"),
        _per_execution_with_epsilon("disk_reads_delta").alias("disk_reads_per_exec"),
        _per_execution_with_epsilon("buffer_gets_delta").alias("buffer_gets_per_exec"),
        *_times_per_execution(),
    )


def compute_io_per_execution(sql_stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute MiB read, fetches, storage-cell bytes and time per execution, by statement, plan and snapshot."""
    return _join_snapshot_times(sql_stats, snapshots).select(
        *_ROW_KEY,
        "optimizer_cost",
        "begin_time",
        "end_time",
        "executions",
        _per_execution("physical_read_bytes_delta", unit=MIB).alias(
            "read_mib_per_exec"
        ),
        _per_execution_with_epsilon("fetches_delta").alias("fetches_per_exec"),
        _per_execution_with_epsilon("cell_uncompressed_bytes_delta").alias(
            "cell_bytes_per_exec"
        ),
        *_times_per_execution(),
    )


def get_top_statements_by_elapsed_time(sql_stats: DataFrame, limit: int) -> DataFrame:
    """Return each database's top statements by elapsed time, with their share of the database total.

    Grouping sets add the total as a row with a null ``sql_id`` that ranks first, so the table is scanned once.
    """
    measures = {
        "elapsed_micro": "elapsed_time",
        "cpu_micro": "cpu_time",
        "executions": "executions",
    }
    totals = (
        sql_stats.dropDuplicates(_ROW_KEY)
        .groupBy("dbid", "sql_id", "plan_hash_value")
        .agg(
            *[
                F.expr(f"sum(coalesce({source}_delta, 0)) AS {name}")
                for name, source in measures.items()
            ]
        )
        .groupingSets([["dbid", "sql_id"], ["dbid"]], "dbid", "sql_id")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.count("*").alias("plan_count"),
        )
    )
    ranked = top_n_per_group(
        totals,
        ["dbid"],
        [F.isnotnull("sql_id"), F.desc("elapsed_micro"), "sql_id"],
        limit + 1,
    )
    return ranked.selectExpr(
        "dbid",
        "rank_no - 1 AS rank_no",
        "sql_id",
        *measures,
        "plan_count",
        "try_divide(elapsed_micro, min_by(elapsed_micro, rank_no) OVER (PARTITION BY dbid)) AS elapsed_share",
    ).where("sql_id IS NOT NULL")


def find_plan_regressions(sql_stats: DataFrame, min_slowdown: float) -> DataFrame:
    """Find statements whose latest plan takes at least ``min_slowdown`` times as long as their fastest plan."""
    plans = (
        sql_stats.where("executions_delta > 0 AND elapsed_time_delta > 0")
        .dropDuplicates(_ROW_KEY)
        .groupBy("dbid", "sql_id", F.col("plan_hash_value").alias("plan"))
        .agg(
            F.expr("sum(elapsed_time_delta) / sum(executions_delta) AS micros"),
            F.min("snap_id").alias("first_snap"),
            F.max("snap_id").alias("last_snap"),
        )
    )
    return (
        plans.groupBy("dbid", "sql_id")
        .agg(
            F.expr("min(struct(-last_snap, plan, micros, first_snap)) AS latest"),
            F.expr("min(struct(micros, plan)) AS best"),
        )
        .where(F.col("latest.micros") >= min_slowdown * F.col("best.micros"))
        .selectExpr(
            "dbid",
            "sql_id",
            "latest.plan AS current_plan",
            "best.plan AS best_plan",
            f"latest.micros / {MICROS_PER_SECOND} AS current_secs",
            f"best.micros / {MICROS_PER_SECOND} AS best_secs",
            "latest.micros / best.micros AS slowdown",
            "latest.first_snap",
        )
    )


def estimate_daily_distinct_counts(
    sql_stats: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Estimate distinct statements and plans per day using HyperLogLog sketches, which merge before the shuffle."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_LG_CONFIG_K)
        )

    return (
        with_snapshot_times(sql_stats, snapshots)
        .groupBy(F.to_date("begin_time").alias("usage_day"))
        .agg(
            estimate_distinct("sql_id").alias("statement_count"),
            estimate_distinct("sql_id", "plan_hash_value").alias("plan_count"),
        )
    )


def _join_snapshot_times(sql_stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    # Including the only non-key string column in the deduplication key allows a hash aggregate instead of a sort.
    deduplicated = sql_stats.dropDuplicates([*_ROW_KEY, "sql_profile"])
    return with_snapshot_times(deduplicated, snapshots).withColumnRenamed(
        "executions_delta", "executions"
    )


def _times_per_execution() -> list[Column]:
    return [
        _per_execution(f"{kind}_time_delta", unit=MICROS_PER_SECOND).alias(
            f"{kind}_secs_per_exec"
        )
        for kind in ("cpu", "elapsed")
    ]


def _per_execution(numerator: str, *, unit: int = 1, places: int = 2) -> Column:
    """Divide by executions, treating zero as one: a running statement uses resources before it completes."""
    return round_ratio(
        numerator,
        "IF(executions = 0, 1, executions)",
        factor=Fraction(1, unit),
        places=places,
    )


def _per_execution_with_epsilon(numerator: str) -> Column:
    """Divide by ``executions + 0.0001``, so that resource usage without a completed execution stands out."""
    return round_ratio(numerator, "executions * 10000 + 1", factor=10000)
