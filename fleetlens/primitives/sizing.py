"""Partition sizing by row count. Fact rows compress to a few bytes, so byte size is a poor estimate of memory use."""

from math import ceil

from pyspark.sql import DataFrame

_MAX_ROWS_PER_TASK = 2**19
_MIN_ROWS_PER_TASK = 2**15


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort or group ``df`` in memory, using all cores if there are enough rows."""
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        ceil(row_count / _MAX_ROWS_PER_TASK),
        min(cores, row_count // _MIN_ROWS_PER_TASK),
    )
