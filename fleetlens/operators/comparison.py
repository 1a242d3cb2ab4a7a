"""Compare two periods for each database, such as before and after a migration, a release or an incident.

Metrics are normalized to rates over the time covered by each period's snapshots, so the periods may differ in length
and have gaps. Cluster instances are summed per snapshot, so a cluster can be compared with the single instance that
replaced it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MICROS_PER_SECOND
from fleetlens.operators.counters import compute_database_increases
from fleetlens.operators.snapshots import with_snapshot_times
from fleetlens.primitives.joins import salted_lookup_join
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.sources.schemas import KEYS, STATISTIC_KEY

_SIDES = ("before", "after")
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def compute_statistic_rates(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the per-second ``rate`` and its ``peak`` for each database and statistic.

    The ``snapshots`` column counts the snapshots that have an increase value.
    """
    return (
        compute_database_increases(counters, snapshots)
        .groupBy("dbid", *STATISTIC_KEY, "snap_id")
        .agg(
            F.expr("sum(CAST(amount_delta AS DECIMAL(19))) AS amount"),
            F.max("length_micros").alias("micros"),
        )
        .groupBy("dbid", *STATISTIC_KEY)
        .agg(
            F.count("*").alias("snapshots"),
            F.expr(
                f"double(sum(amount)) / (sum(micros) / {MICROS_PER_SECOND}) AS rate"
            ),
            F.expr(f"max(double(amount) / (micros / {MICROS_PER_SECOND})) AS peak"),
        )
    )


def compare_rates(before: DataFrame, after: DataFrame, min_factor: float) -> DataFrame:
    """Join two :func:`compute_statistic_rates` results by statistic and add the after/before ratio as ``factor``.

    The ``trend`` is ``rose`` or ``fell`` if one rate exceeds the other and is at least ``min_factor`` times as high,
    ``unknown`` if either period has no rate, and ``steady`` otherwise.
    """
    if min_factor < 1:
        raise ValueError(f"min_factor must be at least 1, got {min_factor}")
    rate_before = F.col("rate_before")
    rate_after = F.col("rate_after")
    trend = (
        F.when(rate_before.isNull() | rate_after.isNull(), "unknown")
        .when(
            (rate_after > rate_before) & (rate_after >= rate_before * min_factor),
            "rose",
        )
        .when(
            (rate_before > rate_after) & (rate_before >= rate_after * min_factor),
            "fell",
        )
        .otherwise("steady")
    )
    joined = _join_before_after(before, after, ["dbid", *STATISTIC_KEY], "full")
    return joined.fillna(0, _before_after_columns("snapshots")).withColumns(
        {"factor": F.try_divide(rate_after, rate_before), "trend": trend}
    )


def get_statement_stats(sql_stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the distinct statement statistics that have an elapsed time and a snapshot of positive duration."""
    timed_stats = sql_stats.where("elapsed_time_delta IS NOT NULL").selectExpr(
        *KEYS["sql_stats"],
        "elapsed_time_delta AS micros",
        "coalesce(executions_delta, 0) AS executions",
    )
    return with_snapshot_times(timed_stats.distinct(), snapshots).where(
        "length_micros > 0"
    )


def compare_statements(before: DataFrame, after: DataFrame, limit: int) -> DataFrame:
    """Rank each database's statements by load increase between two :func:`get_statement_stats` results.

    Load is elapsed seconds per hour. For a statement with completed executions in both periods, ``added_load`` is the
    sum of ``from_volume`` (the cost of the extra executions at the old latency) and ``from_speed`` (the cost of the
    latency change). The plan reported for each period is the one with the most elapsed time. Databases must have
    statistics in both periods. Ties are broken by the lowest plan hash and the lowest ``sql_id``.
    """
    hours_covered = _join_before_after(
        _compute_hours_covered(before), _compute_hours_covered(after), ["dbid"], "inner"
    )
    totals = _join_before_after(
        _aggregate_statement_totals(before),
        _aggregate_statement_totals(after),
        ["dbid", "sql_id"],
        "full",
    )
    metric_templates = {
        "execs_per_hour": "executions_{0} / hours_{0}",
        "secs_per_exec": "try_divide(secs_{0}, executions_{0})",
        "load": "secs_{0} / hours_{0}",
    }
    filled_totals = totals.fillna(0, _before_after_columns("secs", "executions"))
    rates = salted_lookup_join(
        filled_totals, hours_covered, ["dbid"], by="sql_id"
    ).selectExpr(
        "dbid",
        "sql_id",
        *_before_after_columns("plan"),
        *[
            f"{template.format(side)} AS {name}_{side}"
            for name, template in metric_templates.items()
            for side in _SIDES
        ],
    )
    latency_delta_expr = "secs_per_exec_after - secs_per_exec_before"
    volume_effect_expr = (
        "(execs_per_hour_after - execs_per_hour_before) * secs_per_exec_before"
    )
    load_increases = rates.where("load_after > load_before").selectExpr(
        "*",
        "load_after - load_before AS added_load",
        f"IF({latency_delta_expr} IS NULL, NULL, {volume_effect_expr}) AS from_volume",
        f"({latency_delta_expr}) * execs_per_hour_after AS from_speed",
    )
    ranked = top_n_per_group(
        load_increases, ["dbid"], [F.desc("added_load"), "sql_id"], limit
    )
    return ranked.select("dbid", "rank_no", *load_increases.columns[1:])


def _compute_hours_covered(statement_stats: DataFrame) -> DataFrame:
    durations = statement_stats.groupBy("dbid", "snap_id").agg(
        F.max("length_micros").alias("micros")
    )
    return durations.groupBy("dbid").agg(
        (F.sum("micros") / _MICROS_PER_HOUR).alias("hours")
    )


def _aggregate_statement_totals(statement_stats: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("micros", "executions")]
    plan_totals = statement_stats.groupBy("dbid", "sql_id", "plan_hash_value").agg(
        *sum_exprs
    )
    return plan_totals.groupBy("dbid", "sql_id").agg(
        F.expr("min(struct(~micros, plan_hash_value)).plan_hash_value AS plan"),
        (F.sum("micros") / MICROS_PER_SECOND).alias("secs"),
        F.sum("executions").alias("executions"),
    )


def _join_before_after(
    before: DataFrame, after: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    def add_suffix(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed({name: f"{name}_{side}" for name in value_columns})

    value_columns = [name for name in before.columns if name not in join_keys]
    return (
        add_suffix(before, "before")
        .join(add_suffix(after, "after"), list(join_keys), how)
        .select(*join_keys, *_before_after_columns(*value_columns))
    )


def _before_after_columns(*names: str) -> list[str]:
    return [f"{name}_{side}" for name in names for side in _SIDES]
