"""Extract one period of workload history into a standalone data folder for sharing or loading elsewhere."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.functions.times import Period
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.output import OutputFolder
from fleetlens.sources.schemas import FACT_TABLES, INSTANCE_KEY, RUN_KEY, SNAPSHOT_KEY
from fleetlens.sources.tables import FleetTables
from fleetlens.storage import exists, is_inside, make_folder, materialize, release
from fleetlens.stores.repository import ROW_COUNT_COLUMNS

# An empty marker folder that distinguishes extracts, which later extracts may overwrite, from other data folders.
_EXTRACT_MARKER = "_extract"


def snapshots_with_baselines(snapshots_df: DataFrame, period: Period) -> DataFrame:
    """Return the distinct snapshots that begin in ``period``, plus each instance run's preceding baseline snapshot.

    Counters are cumulative, so the baseline is needed to compute rates for the period's first interval.
    """
    in_period_df = snapshots_df.where(period.holds("begin_interval_time"))
    first_snaps_df = in_period_df.groupBy(*RUN_KEY).agg(
        F.min("snap_id").alias("first_snap")
    )
    earlier_df = lookup_join(
        snapshots_df,
        first_snaps_df,
        RUN_KEY,
        "left_semi",
        condition="snap_id < first_snap",
    )
    value_cols = [
        name for name in snapshots_df.columns if name not in (*RUN_KEY, "snap_id")
    ]
    baselines_df = earlier_df.groupBy(*RUN_KEY).agg(
        F.max(F.struct("snap_id", *value_cols)).alias("latest")
    )
    return in_period_df.distinct().unionByName(
        baselines_df.select(*RUN_KEY, "latest.*")
    )


def write_extract(
    tables: FleetTables, period: Period, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write a period's deduplicated snapshots, baselines, runs and facts, and return the output tables by name.

    Zone maps skip unrelated facts. Each database becomes one export with a deterministic id derived from its ``dbid``
    and the period, so a repository accepts the whole extract and can detect a redelivery. The snapshots table is
    truncated first and written last, so an interrupted extract exposes no history rather than an inconsistent one.
    """
    spark = tables.spark
    _mark_as_extract(tables, output.folder)
    snapshots_df = materialize(snapshots_with_baselines(tables["db_snapshots"], period))
    pruned_tables = tables.around(snapshots_df)

    def write(name: str, df: DataFrame) -> DataFrame:
        return output.write_table(df, f"{name}.parquet")

    def write_facts(name: str) -> DataFrame:
        facts_df = lookup_join(
            pruned_tables[name], snapshots_df, SNAPSHOT_KEY, "left_semi"
        )
        return write(
            name,
            facts_df.repartition(*SNAPSHOT_KEY)
            .distinct()
            .sortWithinPartitions("dbid", "snap_id"),
        )

    write("db_snapshots", snapshots_df.limit(0))
    runs_df, *fact_dfs = run_concurrently(
        spark,
        lambda: write(
            "db_instances",
            lookup_join(
                tables["db_instances"], snapshots_df, RUN_KEY, "left_semi"
            ).distinct(),
        ),
        *[partial(write_facts, name) for name in FACT_TABLES],
    )
    export_id = F.xxhash64("dbid", F.lit(f"{period.start}..{period.stop}"))
    exported_snapshots_df = write(
        "db_snapshots", snapshots_df.withColumn("export_id", export_id)
    )
    release(snapshots_df)
    return {
        "db_snapshots": exported_snapshots_df,
        "db_instances": runs_df,
        **dict(zip(FACT_TABLES, fact_dfs)),
    }


def summarize_extract(extract: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Return the snapshot id range, baseline count and per-table row counts for each instance in an extract."""

    def tag_rows(name: str) -> DataFrame:
        is_baseline = (
            ~period.holds("begin_interval_time")
            if name == "db_snapshots"
            else F.lit(False)
        )
        return extract[name].select(
            *SNAPSHOT_KEY, F.lit(name).alias("source"), is_baseline.alias("is_baseline")
        )

    agg_exprs = [
        "min(snap_id) AS first_snap",
        "max(snap_id) AS last_snap",
        "count_if(is_baseline) AS baseline_rows",
    ]
    agg_exprs += [
        f"count_if(source = '{name}') AS {column}"
        for name, column in ROW_COUNT_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, map(tag_rows, ROW_COUNT_COLUMNS))
        .groupBy(*INSTANCE_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


def _mark_as_extract(tables: FleetTables, folder: str) -> None:
    """Mark a folder as an extract. Raise ``ValueError`` if it contains the input or non-extract workload tables."""
    spark = tables.spark
    names = ["db_instances", *ROW_COUNT_COLUMNS]
    if is_inside(spark, tables.folder, folder):
        raise ValueError(
            f"An extract in {folder} could replace its input in {tables.folder}."
        )
    if not exists(spark, f"{folder}/{_EXTRACT_MARKER}") and any(
        exists(spark, f"{folder}/{name}.parquet") for name in names
    ):
        raise ValueError(f"{folder} holds workload tables that are no extract.")
    make_folder(spark, f"{folder}/{_EXTRACT_MARKER}")
