"""Capacity planning jobs: sizing, trends and forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import Period, timestamp_lit
from fleetlens.operators import capacity, forecast
from fleetlens.operators.cpu import HEADROOM, compute_vcpu_readings
from fleetlens.operators.smoothing import smooth_curve
from fleetlens.plans.cpu import cluster_vcpu_timeline
from fleetlens.plans.defaults import AS_OF, QUANTILE_ACCURACY
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.sources.tables import DbidFilter, FleetTables
from fleetlens.storage import materialize


def vcpu_moving_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    window_hours: float = 24,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return each instance's vCPU time series with a centered moving average that smooths out daily seasonality."""
    return capacity.compute_moving_average(
        _readings(spark, data_dir, period, dbids), timedelta(hours=window_hours / 2)
    )


def vcpu_smooth_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: float = 90,
    span: float = 0.75,
    points: int = 80,
    clip: bool = False,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Fit a smooth trend line to each database's vCPU timeline and return its points for plotting."""
    timeline = cluster_vcpu_timeline(
        spark, data_dir, as_of=as_of, days=days, dbids=dbids
    )
    return smooth_curve(timeline, span, points, clip)


def vcpu_growth_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Fit a linear trend to each instance's vCPU history to identify growing instances."""
    return capacity.fit_growth_trend(_readings(spark, data_dir, period, dbids), as_of)


def vcpu_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    held_out_days: float = 1,
    min_readings: int = 24,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a weekly seasonality model per instance and evaluate it on a holdout set, by default the last day.

    Writes the model to ``model``, the predictions to ``table``, and model and baseline errors to ``errors`` as CSV.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    history = _readings(spark, data_dir, None, dbids)
    readings = materialize(
        history.select(*SNAPSHOT_KEY, "begin_time", "end_time", "vcpu")
    )
    is_training = F.col("end_time") < timestamp_lit(
        as_of - timedelta(days=held_out_days)
    )
    model = output.write_table(
        forecast.fit_weekly_seasonality(readings.where(is_training), min_readings),
        "model",
    )
    predictions = output.write_table(
        forecast.predict(model, readings.where(~is_training))
    )
    output.write_csv(
        forecast.compute_forecast_errors(predictions), "errors", header=True
    )
    return predictions


def vcpu_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    accuracy: int = QUANTILE_ACCURACY,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute the approximate median, 95th and 99th percentiles of fleet-wide vCPU usage by hour of day."""
    return capacity.compute_hourly_quantiles(
        _readings(spark, data_dir, period, dbids), accuracy
    )


def busiest_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return the snapshots with the highest vCPU usage across the fleet."""
    instances = FleetTables(spark, data_dir, dbids)["db_instances"]
    return capacity.get_top_readings(
        _readings(spark, data_dir, period, dbids), instances, limit
    )


def host_vcpu_peaks(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Find the peak hour for each host and day, aggregated over all instances on the host."""
    return capacity.compute_host_peaks(
        _readings(spark, data_dir, period), FleetTables(spark, data_dir)["db_instances"]
    )


def instance_sizing_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    headroom: float = HEADROOM,
    period: Period | None = None,
    dbids: DbidFilter = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each instance's requirements on a new platform: typical and peak vCPU, peak I/O and memory.

    Writes ``table`` and ``csv`` with a header.
    """
    tables = FleetTables(spark, data_dir, dbids).during(period)
    output = OutputFolder(spark, output_dir, data_dir)
    profile = output.write_table(
        capacity.build_sizing_profile(
            tables.exactly("counters"), tables["db_snapshots"], headroom
        )
    )
    output.write_csv(profile, header=True)
    return profile


def host_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the hosts that must migrate together because databases span them or have moved between them."""
    return capacity.assign_migration_groups(
        FleetTables(spark, data_dir)["db_instances"]
    )


def migration_group_sizing(
    spark: SparkSession,
    data_dir: str,
    *,
    headroom: float = HEADROOM,
    period: Period | None = None,
) -> DataFrame:
    """Compute the vCPUs to provision for each migration group, sized per host or as one shared pool."""
    instances = FleetTables(spark, data_dir)["db_instances"]
    return capacity.compute_group_sizing(
        _readings(spark, data_dir, period), instances, headroom
    )


def quiet_maintenance_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 4,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Find each database's lowest-load hours of the day, for scheduling backups and cutovers."""
    return capacity.find_lowest_load_windows(
        _readings(spark, data_dir, period, dbids), hours
    )


def _readings(
    spark: SparkSession, data_dir: str, period: Period | None, dbids: DbidFilter = None
) -> DataFrame:
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return compute_vcpu_readings(tables["counters"], tables["db_snapshots"])
