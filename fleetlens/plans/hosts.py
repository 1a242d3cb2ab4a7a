"""Jobs for host metrics, captured output and logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.operators import host_metrics, listener_logs, nfs, spools
from fleetlens.operators.record_repair import repair_records
from fleetlens.plans.defaults import QUANTILE_ACCURACY, RECORD_MARKER
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.bundles import BundleReader, with_bundle_locations
from fleetlens.sources.files import filter_by_file_name
from fleetlens.sources.records import RecordFormat
from fleetlens.sources.tables import FleetTables
from fleetlens.stores.host_samples import HostSampleStore
from fleetlens.stores.listener_archive import PART_BYTES, ListenerArchive
from fleetlens.stores.log_bundles import LogBundleStore
from fleetlens.stores.metric_exports import MetricExportStore

# Schema of the records written by fleet_vcpu_collect.
VCPU_RECORD_SCHEMA = (
    "record_tag string, host_name string, snap_id bigint NOT NULL, instance_name string, "
    "snap_time timestamp_ntz NOT NULL, vcpu double"
)


def capture_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    marker: str = RECORD_MARKER,
    record_schema: str = VCPU_RECORD_SCHEMA,
    time_layout: str = "yyyy-MM-dd HH:mm",
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the typed records that follow ``marker`` in noisy terminal captures.

    Writes all records to ``table``, valid records to ``csv`` and invalid records, with their text, to ``rejected``.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    record_format = RecordFormat(record_schema, time_layout=time_layout, trim=True)
    captures = FleetTables(spark, data_dir).pieces("*.cap")
    records = output.write_table(
        spools.parse_tagged_records(captures, marker, record_format)
    )
    valid_records = records.where("reject_reason IS NULL").select(record_format.names)
    rejected_records = records.where("reject_reason IS NOT NULL").select(
        "file_path", "line_no", "line", "reject_reason"
    )
    run_concurrently(
        spark,
        lambda: output.write_csv(valid_records),
        lambda: output.write_table(rejected_records, "rejected"),
    )
    return records.selectExpr(
        "file_path",
        "line_no",
        "reject_reason IS NULL AS parse_ok",
        *record_format.names,
    )


def capture_record_repairs(
    spark: SparkSession,
    data_dir: str,
    *,
    marker: str = RECORD_MARKER,
    record_schema: str = VCPU_RECORD_SCHEMA,
    time_layout: str = "yyyy-MM-dd HH:mm",
    max_lines: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """The records that capture_to_csv rejects, mended where a terminal wrapped them or a decimal comma split them.

    A record may be wrapped over up to ``max_lines`` lines. Writes all of them as ``table``, the mended ones as ``csv``
    in the layout of capture_to_csv, and those beyond repair, with their text, as ``rejected``.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    record_format = RecordFormat(record_schema, time_layout=time_layout, trim=True)
    captures = FleetTables(spark, data_dir).pieces("*.cap")
    records = output.write_table(
        repair_records(captures, marker, record_format, max_lines)
    )
    repaired_records = records.where("repair IS NOT NULL").select(record_format.names)
    rejected_records = records.where("repair IS NULL").select(
        "file_path", "line_no", "line", "reject_reason"
    )
    run_concurrently(
        spark,
        lambda: output.write_csv(repaired_records),
        lambda: output.write_table(rejected_records, "rejected"),
    )
    return records.drop("line", "reject_reason")


def capture_error_scan(
    spark: SparkSession, data_dir: str, *, marker: str = "ORA-"
) -> DataFrame:
    """Report whether each captured collection run hit a database error, along with the first error line."""
    return spools.summarize_errors(FleetTables(spark, data_dir).pieces("*.cap"), marker)


def spool_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    noise_markers: Sequence[str] = spools.NOISE_MARKERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove repeated headers, empty lines and echoed SQL from client spools.

    Writes ``table``. Sort it by ``file_path`` and ``line_no`` to restore each spool's original line order.
    """
    lines = spools.clean_lines(
        FleetTables(spark, data_dir).pieces("*.lst"), noise_markers
    )
    return OutputFolder(spark, output_dir, data_dir).write_table(lines)


def fleet_spool_union(
    spark: SparkSession,
    data_dir: str,
    *,
    noise_markers: Sequence[str] = spools.NOISE_MARKERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Union a script's output from all databases, labelling each line with its source database.

    Writes ``table``.
    """
    lines = spools.label_lines_by_source(
        FleetTables(spark, data_dir).pieces("*.lst"), noise_markers
    )
    return OutputFolder(spark, output_dir, data_dir).write_table(lines)


def host_metrics_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest host sampler files into a typed table partitioned by day, and return that table.

    Maintains deduplicated samples in ``table`` and lines that are not valid samples in ``rejected``.
    """
    store = HostSampleStore(spark, OutputFolder(spark, output_dir).folder)
    store.apply(FleetTables(spark, data_dir).pieces(host_metrics.SAMPLER_FILE_GLOB))
    return store.table.read()


def host_metric_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_seconds: int = host_metrics.BUCKET_SECONDS,
) -> DataFrame:
    """Average CPU, disk, network, paging and system metrics per host and time bucket (five minutes by default)."""
    chunks = FleetTables(spark, data_dir).pieces(host_metrics.SAMPLER_FILE_GLOB)
    samples = host_metrics.filter_samples(host_metrics.parse_sampler_lines(chunks))
    return host_metrics.compute_bucket_means(
        samples.distinct(), timedelta(seconds=bucket_seconds)
    )


def io_series_by_instance(
    spark: SparkSession,
    data_dir: str,
    *,
    instances: Sequence[str] = ("MART1", "MART2", "STAGE"),
) -> DataFrame:
    """Pivot exported I/O rates for charting, with one row per timestamp and one column per selected instance."""
    return host_metrics.pivot_io_series(
        FleetTables(spark, data_dir).pieces(host_metrics.IO_RATE_FILE_GLOB), instances
    )


def nfs_io_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, quartiles, mean and maximum of latency and throughput for each NFS recording."""
    return nfs.summarize_recordings(
        FleetTables(spark, data_dir).pieces(nfs.RECORDING_GLOB)
    )


def nfs_total_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read, write and total throughput per sample for each NFS recording."""
    return nfs.compute_paired_throughput(
        FleetTables(spark, data_dir).pieces(nfs.RECORDING_GLOB)
    )


def nfs_latency_quantiles_approx(
    spark: SparkSession, data_dir: str, *, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quartiles of NFS read and write latency across all recordings."""
    return nfs.compute_latency_quantiles(
        FleetTables(spark, data_dir).pieces(nfs.RECORDING_GLOB), accuracy
    )


def metric_exports_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = (nfs.RECORDING_GLOB, host_metrics.IO_RATE_FILE_GLOB),
    output_dir: str | None = None,
) -> DataFrame:
    """Load CSV exports using header names and inferred types, and return all stored values.

    Maintains the values in ``loads`` and each file's columns in ``catalog``. Writes records with too few or too many
    fields to ``ragged``.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    store = MetricExportStore(spark, output.folder)
    store.load(FleetTables(spark, data_dir).pieces(*patterns))
    output.write_table(store.ragged_records(), "ragged")
    return store.values()


def metric_export_table(
    spark: SparkSession,
    exports_dir: str,
    *,
    columns: Sequence[str],
    patterns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the exports loaded into ``exports_dir`` as a typed table with the given columns."""
    return MetricExportStore(spark, exports_dir).table(columns, *patterns)


def nfs_export_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the nfs_io_summary statistics for recordings of any size, resolving columns by header name.

    Stores the loaded recordings, as metric_exports_ingest does.
    """
    store = MetricExportStore(spark, OutputFolder(spark, output_dir).folder)
    store.load(FleetTables(spark, data_dir).pieces(nfs.RECORDING_GLOB))
    return nfs.summarize_samples(store.table(nfs.EXPORT_COLUMNS, nfs.RECORDING_GLOB))


def monthly_log_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = ("log", "lst", "cap"),
    output_dir: str | None = None,
) -> DataFrame:
    """Bundle logs, spools and captures into one gzip file per host, kind and month, and return each file's location.

    Maintains ``bundles`` and their ``index``. Source files are not modified and may be deleted between runs.
    """
    store = LogBundleStore(spark, OutputFolder(spark, output_dir).folder)
    chunks = FleetTables(spark, data_dir).pieces(
        *[f"*.{kind}" for kind in kinds], with_empty=True
    )
    store.consolidate(chunks.where("content IS NOT NULL"))
    return store.read()


def search_log_bundles(
    spark: SparkSession,
    bundles_dir: str,
    *,
    pattern: str,
    names: Sequence[str] = ("*",),
    host_names: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return bundled lines matching a regular expression, with their positions in the source file and the bundle.

    Only bundles containing a file that matches the given names, hosts and months (e.g. ``2024-01``) are opened.
    """
    if not BundleReader.are_in(spark, bundles_dir):
        raise FileNotFoundError(f"There are no bundles in {bundles_dir}.")
    reader = BundleReader(spark, bundles_dir)
    entries = filter_by_file_name(reader.index.read(), *names)
    for column, filter_values in (("host_name", host_names), ("bundle_month", months)):
        if filter_values is not None:
            entries = entries.where(F.col(column).isin(list(filter_values)))
    return _search_bundle_entries(reader, entries, pattern)


def bundled_error_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = spools.ERROR_CODE_PATTERN,
    output_dir: str | None = None,
) -> DataFrame:
    """Count error codes per host and month across all bundled logs, including those whose source files were purged.

    Maintains ``bundles`` and their ``index``, as monthly_log_bundles does.
    """
    folder = OutputFolder(spark, output_dir).folder
    monthly_log_bundles(spark, data_dir, output_dir=folder)
    reader = BundleReader(spark, folder)
    return spools.count_error_codes(
        _search_bundle_entries(reader, reader.index.read(), pattern), pattern
    )


def listener_log_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    part_bytes: int = PART_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll daily listener logs into a compressed archive per host and month, and return the archive manifest.

    Maintains ``archives``, in date order, and a ``listing`` of the archived logs. Daily files are not modified and
    may be deleted between runs.
    """
    archive = ListenerArchive(spark, OutputFolder(spark, output_dir).folder, part_bytes)
    archive.roll(
        listener_logs.select_daily_logs(
            FleetTables(spark, data_dir).pieces(listener_logs.DAILY_LOG_GLOB)
        )
    )
    return listener_logs.build_archive_manifest(archive.listing.read())


def append_listener_logs(
    spark: SparkSession,
    archive_dir: str,
    *,
    delivery: DataFrame,
    delivery_no: int | None = None,
) -> DataFrame:
    """Append a batch of host files to the monthly listener archives, and return all archived lines.

    Maintains ``archives`` and their ``listing``. Lists the batch's safely archived logs in ``removable`` but does not
    delete them. ``delivery_no`` defaults to the next sequence number.
    """
    archive = ListenerArchive(spark, archive_dir)
    logs = listener_logs.select_daily_logs(delivery)
    archive.append(logs, delivery_no)
    OutputFolder(spark, archive_dir).write_table(archive.removable(logs), "removable")
    return archive.lines()


def listener_client_inventory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the clients of each service and host from the listener logs, for migration impact analysis.

    Writes the parsed ``connections``.
    """
    logs = listener_logs.select_daily_logs(
        FleetTables(spark, data_dir).pieces(listener_logs.DAILY_LOG_GLOB)
    )
    connections = OutputFolder(spark, output_dir, data_dir).write_table(
        listener_logs.parse_connections(logs), "connections"
    )
    return listener_logs.build_client_inventory(connections)


def _search_bundle_entries(
    reader: BundleReader, entries: DataFrame, pattern: str
) -> DataFrame:
    return with_bundle_locations(
        spools.find_matching_lines(reader.pieces(entries), pattern), entries
    )
