"""Jobs that parse HTML workload reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.text import join_fields
from fleetlens.operators import reports
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.tables import FleetTables


def report_folder_to_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse each HTML report into one typed row, with nulls for fields missing from malformed reports.

    Writes ``table`` and pipe-separated ``csv`` with the report key first.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    summaries = output.write_table(
        reports.summarize_reports(_read_html_reports(spark, data_dir))
    )
    output.write_csv(
        summaries.select("report_key", *summaries.drop("report_key").columns),
        separator="|",
    )
    return summaries


def report_cell_offload_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each report's storage-cell offload totals, which show how much a system benefits from smart storage.

    Writes ``table`` and comma-separated ``lines``, with blank values for systems without storage cells.
    """
    output = OutputFolder(spark, output_dir, data_dir)
    totals = output.write_table(
        reports.extract_activity_totals(
            _read_html_reports(spark, data_dir), reports.OFFLOAD_STATISTICS
        )
    )
    output.write_lines(
        totals, join_fields(",", "report_key", *reports.OFFLOAD_STATISTICS)
    )
    return totals


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table cell of each report as plain text, so that any value can be queried."""
    return reports.cells(_read_html_reports(spark, data_dir))


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report table's type and whether extraction reads it, to help diagnose missing values."""
    return reports.extract_sections(_read_html_reports(spark, data_dir))


def report_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All instance activity statistics of each report, one typed row each."""
    return reports.extract_activity_statistics(_read_html_reports(spark, data_dir))


def report_host_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak load, peak I/O and memory, for use when only reports are available."""
    return reports.compute_host_sizing(
        reports.summarize_reports(_read_html_reports(spark, data_dir))
    )


def _read_html_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetTables(spark, data_dir).files("*.html").where("file_text != ''")
