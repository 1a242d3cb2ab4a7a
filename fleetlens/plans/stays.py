"""Jobs that build the price history of stays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_lit
from fleetlens.operators import stays
from fleetlens.plans.defaults import AS_OF
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.tables import FleetTables
from fleetlens.storage import materialize, release
from fleetlens.stores.stay_history import StayHistory


def stay_intervals_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lodging service's warehouse IDs, interval within the stay and effective price."""
    tables = FleetTables(spark, data_dir)
    return stays.resolve_intervals(
        tables["stay_services"], tables["stays"], tables["price_catalog"]
    )


def stay_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stay at every service start and end to expose overlaps and gaps."""
    return stays.segments(stay_intervals_resolved(spark, data_dir))


def stay_price_history(
    spark: SparkSession, data_dir: str, *, load_time: datetime = AS_OF
) -> DataFrame:
    """Build the slowly changing dimension of stays, with each period's service, price and current flag."""
    return stays.build_price_history(
        stay_intervals_resolved(spark, data_dir), load_time
    )


def stay_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = AS_OF.replace(day=1),
    load_time: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the current services, stays and prices into the stored history, and return a change report.

    Maintains ``table`` and the digests in ``merged``. The first run initializes the table from services inserted
    before ``new_since`` and reports on the rest; later runs detect changes regardless of their dates.
    """
    history = StayHistory(spark, OutputFolder(spark, output_dir).folder)
    intervals = materialize(stay_intervals_resolved(spark, data_dir))
    if history.table.is_new():
        history.merge(
            intervals.where(F.col("inserted_at") < timestamp_lit(new_since)), load_time
        )
    report = history.merge(intervals, load_time)
    release(intervals)
    return report
