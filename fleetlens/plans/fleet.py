"""Storage, inventory and standby reports across all databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import catalog, memory
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.tables import DbidFilter, FleetTables


def tablespace_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 85,
    dbids: DbidFilter = None,
    output_dir: str | None = None
) -> DataFrame:
    """Return the tablespaces across the fleet that are more than ``threshold`` percent full.

    Writes ``table`` and ``csv`` with a header.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    alerts = output.write_table(
        catalog.find_full_tablespaces(_read_catalog(spark, data_dir, dbids), threshold)
    )
    output.write_csv(alerts, header=True)
    return alerts


def tablespace_headroom(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """Return each tablespace's allocated space, segment usage and free space, in MiB."""
    return catalog.compute_tablespace_headroom(_read_catalog(spark, data_dir, dbids))


def memory_parameters(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """Return the six memory settings of each database, in MiB."""
    return memory.get_catalog_memory_settings(_read_catalog(spark, data_dir, dbids))


def inventory_export(
    spark: SparkSession,
    data_dir: str,
    *,
    dbids: DbidFilter = None,
    output_dir: str | None = None
) -> DataFrame:
    """Export each database's version, application and memory as sorted lines for migration planning.

    Writes ``lines``.
    """
    inventory = catalog.build_inventory_lines(_read_catalog(spark, data_dir, dbids))
    OutputFolder(spark, output_dir, data_dir).write_lines(
        inventory, F.col("line"), order=["line_no"]
    )
    return inventory


def version_inventory(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """List each database's software and time-zone file versions, sorted by version, for upgrade planning."""
    return catalog.list_versions(_read_catalog(spark, data_dir, dbids))


def standby_progress_report(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """Report each logical standby's progress in reading and applying changes from its source."""
    return catalog.standby_progress(_read_catalog(spark, data_dir, dbids))


def standby_event_log(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """List each logical standby's apply events in order; the latest events show what is blocking it."""
    return catalog.standby_events(_read_catalog(spark, data_dir, dbids))


def standby_stats_report(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """List the replication statistics of all standbys."""
    return catalog.list_standby_statistics(_read_catalog(spark, data_dir, dbids))


def corruption_report(
    spark: SparkSession, data_dir: str, *, dbids: DbidFilter = None
) -> DataFrame:
    """List the known corrupt block ranges in backups and live data files."""
    return catalog.list_corrupt_blocks(_read_catalog(spark, data_dir, dbids))


def _read_catalog(spark: SparkSession, data_dir: str, dbids: DbidFilter) -> DataFrame:
    return FleetTables(spark, data_dir, dbids)["db_catalog"]
