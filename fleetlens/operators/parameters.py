"""Track instance parameter history and detect configuration drift across cluster members.

Values are compared as strings. Null values are treated as not recorded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.snapshots import get_latest_snapshots, with_snapshot_times
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.series import deduplicate_with_previous_row
from fleetlens.sources.schemas import INSTANCE_KEY, SNAPSHOT_KEY

_SERIES_KEY = (*INSTANCE_KEY, "parameter")


def build_validity_periods(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an instance parameter's ``value`` was unchanged.

    A period runs from the end time of the first snapshot with the value to the end time of the next snapshot with
    a different one. ``valid_to`` is null for the current period. ``after_restart`` indicates whether the instance
    was restarted since ``previous_value`` was last seen; both columns are null for the first period.
    """
    timestamped_values = with_snapshot_times(
        _select_parameter_values(counters), snapshots
    ).select(*_SERIES_KEY, "snap_id", "value", "startup_time", "end_time")
    changes = deduplicate_with_previous_row(
        timestamped_values, _SERIES_KEY, "snap_id"
    ).where("value IS DISTINCT FROM previous.value")
    reversed_changes = changes.selectExpr(
        *_SERIES_KEY,
        "~snap_id AS backwards",
        "value",
        "end_time AS valid_from",
        "previous.value AS previous_value",
        "startup_time != previous.startup_time AS after_restart",
    )
    return deduplicate_with_previous_row(
        reversed_changes, _SERIES_KEY, "backwards"
    ).selectExpr(
        *_SERIES_KEY,
        "value",
        "~backwards AS first_snap",
        "valid_from",
        "previous.valid_from AS valid_to",
        "previous_value",
        "after_restart",
    )


def get_cluster_members(snapshots: DataFrame, max_lag: int) -> DataFrame:
    """Return the latest snapshot key of each active instance, for databases with more than one active instance.

    An instance is active if its latest snapshot ID is at most ``max_lag`` behind the latest ID for its database.
    """
    if max_lag < 0:
        raise ValueError(f"max_lag must not be negative, got {max_lag}")
    database_window = Window.partitionBy("dbid")
    return (
        get_latest_snapshots(snapshots)
        .withColumn(
            "is_active",
            F.max("snap_id").over(database_window) - F.col("snap_id") <= max_lag,
        )
        .withColumn("members", F.count_if("is_active").over(database_window))
        .where("is_active AND members > 1")
        .select(*SNAPSHOT_KEY)
    )


def find_parameter_drift(counters: DataFrame, members: DataFrame) -> DataFrame:
    """Find parameters where an instance from :func:`get_cluster_members` differs from its database's ``usual_value``.

    ``usual_value`` is the most common value across instances, with ties broken by the lowest instance number.
    """
    current_values = lookup_join(
        _select_parameter_values(counters), members, SNAPSHOT_KEY, "left_semi"
    ).distinct()
    parameter_window = Window.partitionBy("dbid", "parameter")
    value_window = Window.partitionBy("dbid", "parameter", "value")
    sort_key = F.struct(
        -F.count("*").over(value_window),
        F.min("instance_number").over(value_window),
        "value",
    )
    return (
        current_values.withColumn("instances", F.count("*").over(parameter_window))
        .withColumn("standing", sort_key)
        .withColumn("usual_value", F.min("standing").over(parameter_window)["value"])
        .where("value != usual_value")
        .select(*SNAPSHOT_KEY, "parameter", "value", "usual_value", "instances")
    )


def _select_parameter_values(counters: DataFrame) -> DataFrame:
    return counters.where(
        "stat_group = 'parameter' AND text_value IS NOT NULL"
    ).selectExpr(*SNAPSHOT_KEY, "stat_name AS parameter", "text_value AS value")
