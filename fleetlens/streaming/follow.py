"""Run streaming queries that write to a folder and resume from its ``progress`` checkpoint.

Without ``poll_seconds``, a query ends once all available data is processed; with it, the query runs until stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    poll_seconds: float | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, because interrupted batches are replayed."""
    _run_streaming_query(
        stream.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        folder,
        poll_seconds,
    )


def append_to_table(
    stream: DataFrame, folder: str, poll_seconds: float | None = None
) -> DataFrame:
    """Append each row to the Parquet ``table`` exactly once, and return that table."""
    _run_streaming_query(
        stream.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
        poll_seconds,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/table")


def _run_streaming_query(
    writer: DataStreamWriter, folder: str, poll_seconds: float | None
) -> None:
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=f"{folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
