"""Process NFS recordings, whose alternating read and write samples have no timestamps and are ordered by line.

A single-chunk recording is paired and summarized within its row, without a shuffle. Samples of a multi-chunk
recording are numbered using a prefix sum over its chunks, so that they can be paired and sorted in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import quantile_of_ranked, quantile_of_sorted
from fleetlens.functions.text import split_lines
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import with_group_row_number
from fleetlens.sources.files import filter_by_file_name
from fleetlens.sources.pieces import as_file_chunks, explode_lines
from fleetlens.sources.records import RecordFormat
from fleetlens.storage import materialize

RECORDING_GLOB = "nfsiostats_*.csv"
# Header names and types of the columns required for a summary.
EXPORT_COLUMNS = {
    "type": "text",
    "op_s": "number",
    "kB_s": "number",
    "kB_op": "number",
    "avg_exe_ms": "number",
}

_SAMPLE_FORMAT = RecordFormat(
    "op_type string, op_s double, kb_s double, kb_op double, avg_exe_ms double"
)
_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Pair the n-th read with the n-th write, dropping unmatched samples.
_SAMPLE_PAIRS_EXPR = """transform(slice(reads, 1, size(writes)), (read, n) -> struct(
    n + 1 AS sample_no, read.op_s * read.kb_op AS read_kb_s, writes[n].op_s * writes[n].kb_op AS write_kb_s))"""


def compute_paired_throughput(files: DataFrame) -> DataFrame:
    """Compute read, write and total kB/s for each sample pair of each recording, from whole or chunked files."""
    pairs = _process_whole_and_split_files(files, _pair_from_arrays, _pair_from_samples)
    return pairs.withColumn("total_kb_s", F.expr("read_kb_s + write_kb_s"))


def summarize_recordings(files: DataFrame) -> DataFrame:
    """Compute the min, exact quartiles, mean and max of latency and throughput per whole or chunked recording."""
    return _process_whole_and_split_files(
        files, _summarize_from_arrays, _summarize_from_samples
    )


def summarize_samples(samples: DataFrame) -> DataFrame:
    """Compute :func:`summarize_recordings` statistics from rows with ``file_path``, ``line_no`` and ``EXPORT_COLUMNS``."""
    samples = samples.where("type IN ('read', 'write')").withColumnRenamed(
        "type", "op_type"
    )
    return _summarize_from_samples(
        with_group_row_number(
            samples, ["file_path", "op_type"], ["line_no"], "sample_no"
        )
    )


def compute_latency_quantiles(files: DataFrame, accuracy: int) -> DataFrame:
    """Compute read and write latency quartiles over all recordings, with a rank error of at most ``1 / accuracy``."""
    samples = _SAMPLE_FORMAT.read(
        explode_lines(filter_by_file_name(files, RECORDING_GLOB))
    )
    quartiles = F.percentile_approx("avg_exe_ms", list(_QUARTILES.values()), accuracy)
    return (
        samples.where("op_type IN ('read', 'write') AND avg_exe_ms IS NOT NULL")
        .groupBy("op_type")
        .agg(
            F.count("*").alias("value_count"),
            F.min("avg_exe_ms").alias("min_ms"),
            *[quartiles[i].alias(f"{name}_ms") for i, name in enumerate(_QUARTILES)],
            F.max("avg_exe_ms").alias("max_ms"),
        )
    )


def _process_whole_and_split_files(
    files: DataFrame,
    process_arrays: Callable[[DataFrame], DataFrame],
    process_samples: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    chunks = filter_by_file_name(as_file_chunks(files), RECORDING_GLOB)
    result = process_arrays(_parse_sample_arrays(chunks.where("is_whole")))
    split_chunks = chunks.where("NOT is_whole")
    return (
        result
        if split_chunks.isEmpty()
        else result.unionByName(
            process_samples(
                _explode_numbered_samples(_parse_sample_arrays(split_chunks))
            )
        )
    )


def _explode_numbered_samples(chunks: DataFrame) -> DataFrame:
    """Explode to one row per sample, numbered by ``sample_no`` within its file and operation type."""
    chunks = materialize(chunks)
    chunk_key = ["file_path", "lines_before"]
    cumulative_window = Window.partitionBy("file_path").orderBy("lines_before")
    offsets = [
        (F.sum(F.size(array_col)).over(cumulative_window) - F.size(array_col)).alias(
            f"{array_col}_ahead"
        )
        for array_col in ("reads", "writes")
    ]
    return (
        lookup_join(chunks, chunks.select(*chunk_key, *offsets), chunk_key)
        .selectExpr(
            "file_path",
            "stack(2, reads_ahead, reads, writes_ahead, writes) AS (ahead, samples)",
        )
        .select("file_path", "ahead", F.posexplode("samples"))
        .selectExpr("file_path", "int(ahead + pos + 1) AS sample_no", "col.*")
    )


def _pair_from_arrays(recordings: DataFrame) -> DataFrame:
    return recordings.selectExpr("file_path", f"inline({_SAMPLE_PAIRS_EXPR})")


def _pair_from_samples(samples: DataFrame) -> DataFrame:
    rates = [
        F.expr(f"max(IF(op_type = '{op_type}', op_s * kb_op, NULL)) AS {op_type}_kb_s")
        for op_type in ("read", "write")
    ]
    pairs = samples.groupBy("file_path", "sample_no").agg(
        *rates, F.count("*").alias("sides")
    )
    return pairs.where("sides = 2").drop("sides")


def _summarize_from_arrays(recordings: DataFrame) -> DataFrame:
    series_expr = f"""stack(4,
        'write_latency', writes.avg_exe_ms,
        'read_latency', reads.avg_exe_ms,
        'read_kb_s', reads.kb_s,
        'total_kb_s', transform({_SAMPLE_PAIRS_EXPR}, pair -> pair.read_kb_s + pair.write_kb_s)) AS (metric, series)"""
    return (
        recordings.selectExpr("file_path", series_expr)
        .where("size(series) > 0")
        .withColumn("known", F.sort_array(F.array_compact("series")))
        .select(
            "file_path",
            "metric",
            F.expr("bigint(size(known)) AS value_count"),
            F.expr("bigint(size(series) - size(known)) AS missing_count"),
            F.array_min("known").alias("min_value"),
            *[
                quantile_of_sorted(F.col("known"), quantile).alias(name)
                for name, quantile in _QUARTILES.items()
            ],
            F.expr(
                "try_divide(aggregate(known, 0D, (total, value) -> total + value), size(known)) AS mean_value"
            ),
            F.array_max("known").alias("max_value"),
        )
    )


def _summarize_from_samples(samples: DataFrame) -> DataFrame:
    pairs = _pair_from_samples(samples)
    series = (
        samples.selectExpr(
            "file_path",
            "op_type || '_latency' AS metric",
            "avg_exe_ms AS value",
            "sample_no",
        )
        .union(
            samples.where("op_type = 'read'").selectExpr(
                "file_path", "'read_kb_s'", "kb_s", "sample_no"
            )
        )
        .union(
            pairs.selectExpr(
                "file_path", "'total_kb_s'", "read_kb_s + write_kb_s", "sample_no"
            )
        )
    )
    ranked_values = with_group_row_number(
        series.dropna(), ["file_path", "metric"], ["value", "sample_no"], "rank_no"
    )
    rank_cols = "value", "rank_no", "group_size"
    quartiles = [
        quantile_of_ranked(*rank_cols, quantile).alias(name)
        for name, quantile in _QUARTILES.items()
    ]
    return (
        ranked_values.unionByName(
            series.where("value IS NULL"), allowMissingColumns=True
        )
        .groupBy("file_path", "metric")
        .agg(
            F.count("value").alias("value_count"),
            F.expr("count_if(value IS NULL) AS missing_count"),
            F.min("value").alias("min_value"),
            *quartiles,
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def _parse_sample_arrays(chunks: DataFrame) -> DataFrame:
    """Parse each chunk into one row with ``reads`` and ``writes`` arrays of typed samples in line order."""

    def to_sample_struct(raw_fields: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for name, value in _SAMPLE_FORMAT.values(raw_fields).items()
            ]
        )

    records = F.filter(
        F.transform(split_lines("file_text"), _SAMPLE_FORMAT.split),
        _SAMPLE_FORMAT.has_all_fields,
    )
    return chunks.select(
        "file_path",
        "lines_before",
        F.transform(records, to_sample_struct).alias("samples"),
    ).selectExpr(
        "file_path",
        "lines_before",
        "filter(samples, sample -> sample.op_type = 'read') AS reads",
        "filter(samples, sample -> sample.op_type = 'write') AS writes",
    )
