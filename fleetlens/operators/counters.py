"""Convert cumulative counters to differences that never span an instance restart.

Counters reset at the start of each run, so a value is only compared with an earlier one from the same run.
There are two ways to choose that earlier value:

* a **delta** uses the statistic's previous value, however many snapshots back, so no activity is lost;
* an **increase** (``<name>_rise``) uses the immediately preceding snapshot, so it covers exactly one interval.

Only counters that match an input snapshot are used. Filter the snapshots first (``filter_healthy_snapshots``,
``filter_recent_snapshots``), because filtering afterwards gives different deltas at the boundaries.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import any_of
from fleetlens.functions.numbers import MICROS_PER_SECOND
from fleetlens.operators.snapshots import (
    select_snapshot_times,
    with_duration,
    with_run_names,
    with_snapshot_times,
)
from fleetlens.primitives.series import (
    deduplicate_with_previous_row,
    join_consecutive_rows,
    with_previous_non_null,
)
from fleetlens.sources.schemas import RUN_KEY, SNAPSHOT_KEY, STATISTIC_KEY

CUMULATIVE_GROUPS = ("time_model", "sysstat", "osstat", "event")
# Excludes OS counters because they describe a host, which several databases may share.
DATABASE_GROUPS = ("time_model", "sysstat", "event")


class Statistic(NamedTuple):
    """A named series in the ``counters`` table, and the column that holds its value."""

    group: str
    name: str
    column: str = "stat_value"

    def matches(self) -> Column:
        """Return a predicate that matches the rows of this statistic."""
        return (F.col("stat_name") == self.name) & (F.col("stat_group") == self.group)

    def value(self) -> Column:
        """Return the row's value if it matches this statistic, otherwise null."""
        return F.when(self.matches(), F.col(self.column))


def with_statistic_columns(
    counters: DataFrame, statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Filter to the given statistics and select ``<name>`` and ``has_<name>`` columns for each."""
    predicates = {name: statistic.matches() for name, statistic in statistics.items()}
    return counters.where(any_of(predicates.values())).select(
        *SNAPSHOT_KEY,
        *[
            F.when(predicates[name], F.col(statistic.column)).alias(name)
            for name, statistic in statistics.items()
        ],
        *[predicate.alias(f"has_{name}") for name, predicate in predicates.items()],
    )


def pivot_counters(
    counters: DataFrame, snapshots: DataFrame, statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Pivot the statistics into columns, returning one row per snapshot with its timestamps and ``length_micros``.

    ``has_<name>`` is true where the statistic has a row, even one with a null value.

    A single aggregation over the union of both tables deduplicates, pivots and attaches the timestamps. It
    aggregates partially before the shuffle and needs no join, so a skewed key cannot overload a task.
    """
    unioned = with_statistic_columns(counters, statistics).unionByName(
        select_snapshot_times(snapshots), allowMissingColumns=True
    )
    agg_exprs = [
        F.expr(f"max({name}) AS {name}")
        for name in unioned.columns
        if name not in SNAPSHOT_KEY
    ]
    return with_duration(
        unioned.groupBy(*SNAPSHOT_KEY).agg(*agg_exprs).where("startup_time IS NOT NULL")
    )


def compute_snapshot_deltas(
    counters: DataFrame,
    snapshots: DataFrame,
    statistics: Mapping[str, Statistic],
    instances: DataFrame | None = None,
) -> DataFrame:
    """Return the snapshots that have any of the statistics, with a ``<name>_delta`` column for each.

    The delta is null for a statistic's first row in a run or if either value is null, and negative if the counter
    decreased. If ``instances`` is given, host and instance names are added and unmatched runs are dropped.
    """
    struct_columns = {
        f"{name}_row": F.expr(f"IF(has_{name}, struct({name}), NULL)")
        for name in statistics
    }
    delta_columns = {
        f"{name}_delta": F.expr(f"{name}_row.{name} - prev_{name}_row.{name}")
        for name in statistics
    }
    samples = _get_snapshots_with_statistics(
        counters, snapshots, statistics
    ).withColumns(struct_columns)
    deltas = (
        with_previous_non_null(samples, RUN_KEY, "snap_id", list(struct_columns))
        .withColumns(delta_columns)
        .drop(*struct_columns, *[f"prev_{name}" for name in struct_columns])
    )
    return deltas if instances is None else with_run_names(deltas, instances)


def compute_snapshot_increases(
    counters: DataFrame, snapshots: DataFrame, statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Compute each statistic's increase between consecutive snapshots that both have at least one of the statistics."""
    return with_increases(
        _get_snapshots_with_statistics(counters, snapshots, statistics), statistics
    )


def with_increases(samples: DataFrame, value_columns: Collection[str]) -> DataFrame:
    """Keep samples that immediately follow another in the same run, and add the increase as ``<name>_rise``."""
    return (
        join_consecutive_rows(samples, RUN_KEY, "snap_id", list(value_columns))
        .withColumns(
            {f"{name}_rise": F.expr(f"{name} - prev_{name}") for name in value_columns}
        )
        .drop(*[f"prev_{name}" for name in value_columns])
    )


def compute_series_deltas(
    facts: DataFrame,
    snapshots: DataFrame,
    series_key: Sequence[str],
    value_columns: Sequence[str],
    time_columns: Sequence[str],
) -> DataFrame:
    """Compute deltas for long-format facts keyed by ``series_key``, so series names need not be known in advance.

    Returns each distinct fact that has a snapshot, with ``prev_snap_id``, ``<value>_delta`` and the requested
    ``time_columns``: any of ``begin_time``, ``end_time`` and ``length_micros``.
    """
    facts_with_times = with_snapshot_times(facts, snapshots).select(
        *RUN_KEY, *series_key, "snap_id", *value_columns, *time_columns
    )
    delta_columns = {
        f"{name}_delta": F.expr(f"{name} - previous.{name}") for name in value_columns
    }
    return (
        deduplicate_with_previous_row(
            facts_with_times, [*RUN_KEY, *series_key], "snap_id"
        )
        .withColumns({"prev_snap_id": F.col("previous.snap_id"), **delta_columns})
        .drop("previous")
    )


def compute_all_deltas(
    counters: DataFrame,
    snapshots: DataFrame,
    stat_groups: Collection[str] = CUMULATIVE_GROUPS,
) -> DataFrame:
    """Compute deltas for every statistic in ``stat_groups``, returning one row per counter that has a snapshot."""
    cumulative_counters = counters.where(F.col("stat_group").isin(list(stat_groups)))
    return compute_series_deltas(
        cumulative_counters, snapshots, STATISTIC_KEY, ["stat_value"], ["length_micros"]
    ).selectExpr(
        *SNAPSHOT_KEY,
        *STATISTIC_KEY,
        "prev_snap_id",
        "stat_value_delta AS stat_delta",
        f"length_micros / {MICROS_PER_SECOND} AS secs",
    )


def compute_database_increases(
    counters: DataFrame, snapshots: DataFrame, *time_columns: str
) -> DataFrame:
    """Compute each database statistic's increase as ``amount_delta``, with ``length_micros`` and any ``time_columns``.

    Wait events are measured in microseconds waited. Negative deltas and snapshots without a positive duration
    are excluded.
    """
    amounts = counters.where(F.col("stat_group").isin(*DATABASE_GROUPS)).withColumn(
        "amount", F.expr("IF(stat_group = 'event', time_waited_micro, stat_value)")
    )
    deltas = compute_series_deltas(
        amounts, snapshots, STATISTIC_KEY, ["amount"], ["length_micros", *time_columns]
    )
    return deltas.where(
        "prev_snap_id + 1 = snap_id AND amount_delta >= 0 AND length_micros > 0"
    )


def _get_snapshots_with_statistics(
    counters: DataFrame, snapshots: DataFrame, statistics: Mapping[str, Statistic]
) -> DataFrame:
    has_any_statistic = " OR ".join(f"has_{name}" for name in statistics)
    return pivot_counters(counters, snapshots, statistics).where(has_any_statistic)
