"""Writes a job's results to its output folder."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from fleetlens.storage import list_child_names, exists, unique_scratch_path, is_inside

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting, and preserve whitespace and full timestamp precision.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Matches part files and entries created by the output committer.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging)")


class OutputFolder:
    """Writes each result of a job to a subfolder of its own, in place of that result of an earlier run.

    Nothing else in the folder is touched. Without a ``folder``, the job gets a new one on shared storage.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, source: str | None = None
    ) -> None:
        """``source`` is the job's input folder, which must never be overwritten."""
        self._spark = spark
        self._source = source
        self.folder = folder or unique_scratch_path(spark, "output")
        logger.info("Writing results to %s", self.folder)

    def write_table(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream outputs do not recompute it."""
        path = self._replaceable_path(name)
        df.write.parquet(path, mode="overwrite")
        return self._spark.read.schema(df.schema).parquet(path)

    def write_csv(
        self,
        df: DataFrame,
        name: str = "csv",
        *,
        separator: str = ",",
        header: bool = False,
    ) -> None:
        """Write ``df`` as CSV, with nulls as empty fields."""
        writer = df.write.options(**_CSV_OPTIONS)
        writer.csv(
            self._replaceable_path(name), mode="overwrite", sep=separator, header=header
        )

    def write_lines(
        self,
        df: DataFrame,
        line: Column,
        name: str = "lines",
        *,
        order: Sequence[str] = (),
    ) -> None:
        """Write one line of text per row.

        ``order`` lists the sort columns and may include ``line``. Reading the files in name order preserves the sort.
        """
        lines_df = df.withColumn("line", line)
        if order:
            lines_df = lines_df.orderBy(*order)
        lines_df.select("line").write.mode("overwrite").text(
            self._replaceable_path(name)
        )

    def write_pages(
        self, df: DataFrame, page: Column, key: Sequence[str], name: str
    ) -> None:
        """Write each row's single-line HTML page, partitioned by ``key``. Pages for other keys are preserved."""
        path = f"{self.folder}/{name}"
        if self._source and is_inside(self._spark, self._source, path):
            raise ValueError(
                f"Writing to {path} could replace the input in {self._source}."
            )
        # Fix the partition count; otherwise Spark would coalesce by data size and write every file in a single task.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.select(*key, page.alias("page"))
            .repartition(num_partitions, *key)
            .write.partitionBy(*key)
        )
        # Dynamic overwrite makes the driver swap partition folders one by one, which a new output path does not need.
        mode = "overwrite" if exists(self._spark, path) else "errorifexists"
        # Only Spark's CSV writer supports a custom file extension. It leaves text without tabs or quotes unchanged.
        writer.options(partitionOverwriteMode="dynamic", extension="htm").csv(
            path, mode=mode, sep="\t"
        )

    def _replaceable_path(self, name: str) -> str:
        """Return a result's output path after checking that it contains neither the job's input nor unrelated files."""
        path = f"{self.folder}/{name}"
        subfolder = f"{self.folder}/{name.partition('/')[0]}"
        if self._source and is_inside(self._spark, self._source, subfolder):
            raise ValueError(
                f"Writing to {path} would replace the input in {self._source}."
            )
        if not all(
            _SPARK_OUTPUT_PATTERN.match(entry)
            for entry in list_child_names(self._spark, path)
        ):
            raise ValueError(
                f"{path} holds files that are not the result of an earlier run."
            )
        return path
