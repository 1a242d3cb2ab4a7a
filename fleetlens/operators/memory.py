"""Memory settings and usage for the shared area (SGA) and the per-process private areas (PGA)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MIB, round_ratio
from fleetlens.functions.text import parse_unsigned_int
from fleetlens.operators.counters import Statistic, pivot_counters
from fleetlens.operators.snapshots import with_run_names
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.schemas import INSTANCE_KEY, RUN_KEY, SNAPSHOT_KEY

SGA_PARAMETERS = ("sga_max_size", "sga_target")
PGA_PARAMETERS = ("pga_aggregate_limit", "pga_aggregate_target")
MEMORY_PARAMETERS = (
    *SGA_PARAMETERS,
    *PGA_PARAMETERS,
    "memory_max_target",
    "memory_target",
)

PGA_HIGH_WATER = Statistic("pgastat", "maximum PGA allocated")
SGA_LIMIT = Statistic("parameter", "sga_max_size", "text_value")


def compute_pga_peaks(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Compute the peak PGA allocation per instance name, in MiB."""
    run_peaks = (
        pivot_counters(counters, snapshots, {"pga": PGA_HIGH_WATER})
        .where("has_pga")
        .groupBy(*RUN_KEY)
        .agg(F.max("pga").alias("pga"))
    )
    peak_mib = round_ratio("max(pga)", factor=Fraction(1, MIB))
    return (
        with_run_names(run_peaks, instances)
        .groupBy("instance_name")
        .agg(peak_mib.alias("max_pga_mib"))
    )


def compute_instance_memory_peaks(counters: DataFrame) -> DataFrame:
    """Compute the maximum recorded PGA allocation and SGA limit per instance, in bytes."""
    return (
        counters.where(PGA_HIGH_WATER.matches() | SGA_LIMIT.matches())
        .groupBy(*INSTANCE_KEY)
        .agg(
            F.max(PGA_HIGH_WATER.value()).alias("max_pga_bytes"),
            F.max(_parse_byte_count(SGA_LIMIT.value())).alias("max_sga_bytes"),
        )
    )


def get_snapshot_memory_settings(
    counters: DataFrame, snapshots: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return the configured SGA and PGA sizes for each given snapshot that has both.

    ``snapshots`` must already be deduplicated. Only the parameters of those snapshots are aggregated.
    """
    stat_name = F.col("stat_name")
    size_bytes = _parse_byte_count("text_value")
    settings = counters.where("stat_group = 'parameter'").where(
        stat_name.isin(*SGA_PARAMETERS, *PGA_PARAMETERS)
    )
    by_snapshot = lookup_join(settings, snapshots, SNAPSHOT_KEY).groupBy(
        *SNAPSHOT_KEY, "startup_time"
    )
    sizes = by_snapshot.agg(
        F.max(F.when(stat_name.isin(*SGA_PARAMETERS), size_bytes)).alias("sga_bytes"),
        F.max(F.when(stat_name.isin(*PGA_PARAMETERS), size_bytes)).alias("pga_bytes"),
    )
    return with_run_names(sizes.dropna(), instances).select(
        *SNAPSHOT_KEY, "host_name", "instance_name", "sga_bytes", "pga_bytes"
    )


def get_catalog_memory_settings(catalog: DataFrame) -> DataFrame:
    """Return each database's current memory settings in whole MiB, or null if a value is not a plain byte count."""
    return (
        catalog.select("dbid", "db_name", F.inline("db_settings"))
        .where(F.col("setting_name").isin(*MEMORY_PARAMETERS))
        .withColumn("size_bytes", _parse_byte_count("setting_value"))
        .withColumn(
            "size_mib", round_ratio("size_bytes", factor=Fraction(1, MIB), places=0)
        )
        .select("dbid", "db_name", "setting_name", "size_mib")
    )


def _parse_byte_count(setting: Column | str) -> Column:
    """Parse a text setting as a byte count so that it compares numerically (1000 > 900).

    Values with a unit suffix, such as ``512M``, return null.
    """
    return parse_unsigned_int(setting, max_digits=18)
