"""Parse and aggregate host metrics (CPU, disk, network, paging, system activity) and exported I/O rates."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import truncate_time
from fleetlens.sources.files import filter_by_file_name
from fleetlens.sources.pieces import explode_lines
from fleetlens.sources.records import RecordFormat

METRICS = (
    "cpu_usr",
    "cpu_sys",
    "disk_read",
    "disk_write",
    "net_recv",
    "net_send",
    "page_in",
    "page_out",
    "interrupts",
    "ctx_switches",
)
METRIC_FIELDS = ", ".join(f"{metric} double" for metric in METRICS)
BUCKET_SECONDS = 300
SAMPLER_FILE_GLOB = "dstat_*.csv"
IO_RATE_FILE_GLOB = "rw_stats_*.csv"

_SAMPLE_FORMAT = RecordFormat(f"sample_time timestamp_ntz, {METRIC_FIELDS}")
_IO_RATE_FORMAT = RecordFormat(
    "instance string, sample_time timestamp_ntz, readb_sec double, iobytes_sec double"
)


def parse_sampler_lines(files: DataFrame) -> DataFrame:
    """Parse every line of the sampler files into typed fields. ``sample_time`` is null for non-sample lines."""
    return _SAMPLE_FORMAT.read(
        explode_lines(
            filter_by_file_name(files, SAMPLER_FILE_GLOB), "file_path", "host_name"
        )
    )


def filter_samples(lines: DataFrame) -> DataFrame:
    """Filter sampler lines to valid samples and add ``sample_day``. Duplicate samples are not removed."""
    return lines.where("sample_time IS NOT NULL").select(
        "host_name",
        "sample_time",
        F.to_date("sample_time").alias("sample_day"),
        *METRICS,
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty sampler lines that are not valid samples, such as warnings and truncated lines."""
    return lines.where("sample_time IS NULL AND line != ''").select(
        "file_path", "line_no", "line"
    )


def compute_bucket_means(samples: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Compute the sample count and the mean of each metric per host and time bucket."""
    bucket_start = truncate_time("sample_time", bucket_width).alias("bucket_start")
    return samples.groupBy("host_name", bucket_start).agg(*bucket_aggregates())


def bucket_aggregates() -> list[Column]:
    """Return the aggregate expressions for a time bucket: the sample count and the mean of each metric."""
    return [
        F.count("*").alias("sample_count"),
        *[F.avg(metric).alias(metric) for metric in METRICS],
    ]


def pivot_io_series(files: DataFrame, instance_names: Sequence[str]) -> DataFrame:
    """Pivot total I/O bytes per second by sample time, with a column per listed instance and one for all others.

    The first record of a run has no read rate, so records without one are dropped.
    """
    records = _IO_RATE_FORMAT.read(
        explode_lines(filter_by_file_name(files, IO_RATE_FILE_GLOB))
    )
    instance = F.coalesce("instance", F.lit(""))
    rate = F.col("iobytes_sec")
    return (
        records.dropna(subset=["sample_time", "readb_sec"])
        .groupBy("sample_time")
        .agg(
            *[
                F.sum(F.when(instance == name, rate)).alias(
                    re.sub(r"\W", "_", name.lower())
                )
                for name in instance_names
            ],
            F.sum(F.when(~instance.isin(list(instance_names)), rate)).alias(
                "other_instances"
            ),
        )
    )
