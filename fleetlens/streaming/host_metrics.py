"""Time-bucketed host metrics that remain exact with arbitrarily late samples."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import cached
from fleetlens.functions.times import timestamp_lit, truncate_time
from fleetlens.operators import host_metrics
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.buckets import PartitionScheme, Reach
from fleetlens.sinks.keyed_table import KeyedTable

_KEY = ["host_name", "bucket_start"]
_SAMPLE_SCHEMA = (
    f"host_name string, sample_time timestamp_ntz, {host_metrics.METRIC_FIELDS}"
)
_BUCKET_SCHEMA = f"host_name string, bucket_start timestamp_ntz, sample_count bigint, {host_metrics.METRIC_FIELDS}"


class HostMetricBuckets:
    """Stores deduplicated ``samples`` and their ``buckets``, partitioned by day, and recomputes affected buckets.

    A batch reads only the partitions it affects. A partition's files are compacted as they accumulate, and into one
    layer once ``settle_after`` batches have left it unchanged; late samples can still be added afterwards. History is
    stored in tables rather than in streaming state, so executors hold nothing between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: timedelta,
        *,
        settle_after: int = 12,
    ) -> None:
        if width <= timedelta(0) or timedelta(days=1) % width:
            raise ValueError(f"the bucket width must divide a day, got {width}")
        self._width = width
        make_table = partial(KeyedTable, spark, settle_after=settle_after)
        self.samples = make_table(
            f"{folder}/samples",
            _SAMPLE_SCHEMA,
            parts=PartitionScheme("sample_day", F.to_date("sample_time")),
        )
        self.buckets = make_table(
            f"{folder}/table",
            _BUCKET_SCHEMA,
            _KEY,
            parts=PartitionScheme("bucket_day", F.to_date("bucket_start")),
        )

    @staticmethod
    def prepare(files: DataFrame) -> DataFrame:
        """Parse the sampler files into samples."""
        return host_metrics.filter_samples(host_metrics.parse_sampler_lines(files))

    def apply(self, samples: DataFrame) -> None:
        """Upsert a prepared micro-batch of samples and recompute the affected buckets."""
        bucket_start = truncate_time("sample_time", self._width).alias("bucket_start")
        with cached(samples.distinct()) as incoming:
            affected_buckets = incoming.select("host_name", bucket_start).distinct()
            bound_exprs = [
                agg_func(name) for name in _KEY for agg_func in (F.min, F.max)
            ]
            days, *host_bounds, min_start, max_start = affected_buckets.select(
                F.collect_set(F.to_date("bucket_start")), *bound_exprs
            ).first()
            if not days:
                return
            self.samples.upsert(incoming)
            # Each layer holds only some batches' samples, so these bounds skip most of a day using file statistics.
            in_period = F.col("sample_time").between(
                timestamp_lit(min_start), timestamp_lit(max_start) + self._width
            )
            in_bounds = F.col("host_name").between(*host_bounds) & in_period
            candidates = self.samples.read(
                reach=Reach(frozenset(map(str, days)), in_bounds)
            )
            bucket_samples = lookup_join(
                candidates.select("*", bucket_start),
                affected_buckets,
                _KEY,
                "left_semi",
            )
            self.buckets.upsert(
                host_metrics.compute_bucket_means(
                    bucket_samples.drop("bucket_start"), self._width
                )
            )

    def read(self) -> DataFrame:
        """Return the current buckets."""
        return self.buckets.read()
