"""Wait event metrics: session wait counts and wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MICROS_PER_SECOND
from fleetlens.operators.counters import (
    Statistic,
    compute_series_deltas,
    compute_snapshot_deltas,
)
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.sources.schemas import SNAPSHOT_KEY


def compute_event_deltas(
    counters: DataFrame, snapshots: DataFrame, event: str
) -> DataFrame:
    """Compute an event's wait count and wait time per snapshot; both are null for the first snapshot of a run."""
    statistics = {
        "waits": Statistic("event", event),
        "waited": Statistic("event", event, "time_waited_micro"),
    }
    return compute_snapshot_deltas(counters, snapshots, statistics).selectExpr(
        *SNAPSHOT_KEY,
        "startup_time",
        "begin_time",
        "end_time",
        "waits_delta AS waits",
        "waited_delta AS waited_micro",
        f"length_micros / {MICROS_PER_SECOND} AS secs",
    )


def get_top_wait_events(
    counters: DataFrame, snapshots: DataFrame, limit: int
) -> DataFrame:
    """Return the top events by total wait time for each database and day.

    Only deltas between consecutive snapshots are included, and only if neither of the event's counters decreased.
    """
    events = counters.where("stat_group = 'event'").withColumnsRenamed(
        {
            "stat_name": "event_name",
            "stat_value": "waits",
            "time_waited_micro": "waited",
        }
    )
    daily_totals = (
        compute_series_deltas(
            events, snapshots, ["event_name"], ["waits", "waited"], ["begin_time"]
        )
        .where("prev_snap_id + 1 = snap_id AND waits_delta >= 0 AND waited_delta >= 0")
        .groupBy("dbid", F.to_date("begin_time").alias("wait_day"), "event_name")
        .agg(
            F.sum("waits_delta").alias("waits"),
            F.sum("waited_delta").alias("waited_micro"),
        )
    )
    return top_n_per_group(
        daily_totals,
        ["dbid", "wait_day"],
        [F.desc("waited_micro"), "event_name"],
        limit,
    ).selectExpr(
        "dbid",
        "wait_day",
        "rank_no",
        "event_name",
        "waits",
        "waited_micro",
        "try_divide(waited_micro / 1000, waits) AS avg_wait_ms",
    )
