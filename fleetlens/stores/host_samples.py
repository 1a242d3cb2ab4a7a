"""Host metric samples, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.actions import run_concurrently
from fleetlens.operators import host_metrics
from fleetlens.sinks.append_tables import AppendTable, DayPartitionedTable
from fleetlens.storage import materialize, release

_SCHEMA = f"host_name string, sample_time timestamp_ntz, sample_day date, {host_metrics.METRIC_FIELDS}"


class HostSampleStore:
    """Stores deduplicated samples in ``table`` and malformed lines in ``rejected``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.table = DayPartitionedTable(
            spark, f"{folder}/table", _SCHEMA, day="sample_day"
        )
        self.rejected = AppendTable(
            spark, f"{folder}/rejected", "file_path string, line_no int, line string"
        )

    def apply(self, files: DataFrame) -> None:
        """Ingest a batch of host metric files."""
        lines = materialize(host_metrics.parse_sampler_lines(files))
        samples = host_metrics.filter_samples(lines)
        run_concurrently(
            self._spark,
            lambda: self.table.append_new(
                samples.distinct(), self.table.stored_days_in(samples)
            ),
            lambda: self.rejected.append_new(
                host_metrics.filter_malformed_lines(lines)
            ),
        )
        release(lines)
