"""Fleet-wide reports from the catalog, which holds one row per database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MIB, round_ratio
from fleetlens.functions.text import join_fields
from fleetlens.functions.times import format_time
from fleetlens.primitives.ranking import with_global_row_number

SYSTEM_TABLESPACES = ("SYSTEM", "SYSAUX")
STORAGE_MANAGER_MARKER = "ASM"


def is_storage_manager(name_column: str) -> Column:
    """Return whether the name identifies a storage manager (ASM) instance, which runs alongside the databases."""
    return F.coalesce(F.col(name_column).contains(STORAGE_MANAGER_MARKER), F.lit(False))


def find_full_tablespaces(catalog: DataFrame, threshold_pct: float) -> DataFrame:
    """Return tablespaces more than ``threshold_pct`` percent full. One with no free extents is 100% full."""
    return (
        _aggregate_tablespace_sizes(
            catalog, "free_space", "free_bytes", "db_name", "host_name"
        )
        .withColumn(
            "percent_used",
            round_ratio("allocated_bytes - free_bytes", "allocated_bytes", factor=100),
        )
        .where((F.col("allocated_bytes") > 0) & (F.col("percent_used") > threshold_pct))
    )


def compute_tablespace_headroom(catalog: DataFrame) -> DataFrame:
    """Compute allocated, occupied and free MiB for every tablespace that has data files."""
    return _aggregate_tablespace_sizes(catalog, "segments", "occupied_bytes").select(
        "dbid",
        "tablespace_name",
        F.expr(f"allocated_bytes / {MIB} AS allocated_mib"),
        F.expr(f"occupied_bytes / {MIB} AS occupied_mib"),
        _free_mib("allocated_bytes", "occupied_bytes").alias("free_mib"),
    )


def plan_audit_purges(catalog: DataFrame, min_free_mib: float) -> DataFrame:
    """Choose a purge action for each database that writes its audit trail to a table.

    Deleting rows needs working space, so the table is truncated when its tablespace has less than
    ``min_free_mib`` free. Otherwise the delete policy depends on whether that is a system tablespace.
    """

    def build_audit_bytes_expr(sizes_column: str) -> str:
        entry_bytes_expr = "IF(entry.tablespace_name = audit_tablespace, coalesce(entry.size_bytes, 0), 0)"
        return f"coalesce(aggregate({sizes_column}, 0L, (total, entry) -> total + {entry_bytes_expr}), 0)"

    action = (
        F.when(F.col("free_mib") < min_free_mib, "truncate")
        .when(F.col("audit_tablespace").isin(*SYSTEM_TABLESPACES), "delete_policy_1")
        .otherwise("delete_policy_2")
    )
    return (
        catalog.where("contains(audit_trail, 'DB') OR contains(audit_trail, 'TRUE')")
        .withColumn(
            "free_mib",
            _free_mib(
                build_audit_bytes_expr("data_files"), build_audit_bytes_expr("segments")
            ),
        )
        .select("dbid", "audit_tablespace", "free_mib", action.alias("planned_action"))
    )


def build_inventory_lines(catalog: DataFrame) -> DataFrame:
    """Build one comma-separated line per database for migration planning, numbered in sorted order."""
    label = join_fields("", "db_name", "migration_flag", "db_version")
    lines = catalog.select(
        "dbid",
        join_fields(",", label, "app_name", F.lit(""), "sga_gb", "pga_gb").alias(
            "line"
        ),
    )
    return with_global_row_number(lines, ["line", "dbid"], "line_no").select(
        "dbid", "line_no", "line"
    )


def list_versions(catalog: DataFrame) -> DataFrame:
    """List the software and time zone file versions of every database, numbered in version order."""
    columns = ["db_name", "db_version", "timezone_version"]
    databases = catalog.where(
        ~is_storage_manager("db_name") & F.col("db_version").rlike(r"\A[0-9]")
    )
    order_by = ["db_version", F.asc_nulls_last("timezone_version"), "dbid"]
    return with_global_row_number(
        databases.select("dbid", *columns), order_by, "sort_no"
    ).select("dbid", "sort_no", *columns)


def standby_progress(catalog: DataFrame) -> DataFrame:
    """Return the system change number (SCN) and time up to which each standby has applied, read and received changes."""
    progress_columns = []
    for stage in ("applied", "read", "newest"):
        progress_columns.append(F.col(f"standby_progress.{stage}_scn"))
        progress_columns.append(
            format_time(f"standby_progress.{stage}_time", "yyyy-MM-dd_HH:mm:ss").alias(
                f"{stage}_time"
            )
        )
    return catalog.where("standby_progress IS NOT NULL").select(
        "dbid", "db_name", *progress_columns
    )


def standby_events(catalog: DataFrame) -> DataFrame:
    """List each standby's apply events, numbered by event time, commit SCN and current SCN with nulls last."""
    sort_keys = ", ".join(
        f"isnull(event.{name}), event.{name}"
        for name in ("event_time", "commit_scn", "current_scn")
    )
    events_expr = f"transform(array_compact(standby_events), (event, position) -> struct({sort_keys}, position, event))"
    return catalog.selectExpr(
        "dbid", "db_name", f"posexplode(sort_array({events_expr}))"
    ).selectExpr("dbid", "pos + 1 AS event_no", "db_name", "col.event.*")


def list_standby_statistics(catalog: DataFrame) -> DataFrame:
    """List the replication statistics of each standby, as reported."""
    return catalog.select("dbid", "db_name", F.inline(F.array_compact("standby_stats")))


def list_corrupt_blocks(catalog: DataFrame) -> DataFrame:
    """List each database's corrupt block ranges, labelled by whether they are in a backup or a live file."""
    stack_expr = "stack(2, 'backup', backup_blocks, 'database', database_blocks) AS (found_in, ranges)"
    return catalog.selectExpr("dbid", "db_name", stack_expr).select(
        "dbid", "db_name", "found_in", F.inline(F.array_compact("ranges"))
    )


def _aggregate_tablespace_sizes(
    catalog: DataFrame, sizes_column: str, total_alias: str, *extra_columns: str
) -> DataFrame:
    """Compute ``allocated_bytes`` and the total of the ``sizes_column`` array for each tablespace with data files."""
    stack_expr = (
        f"stack(2, true, data_files, false, {sizes_column}) AS (is_file, sizes)"
    )
    return (
        catalog.selectExpr("dbid", *extra_columns, stack_expr)
        .select("dbid", *extra_columns, "is_file", F.inline("sizes"))
        .groupBy("dbid", "tablespace_name", *extra_columns)
        .agg(
            F.expr(
                "coalesce(sum(size_bytes) FILTER (WHERE is_file), 0) AS allocated_bytes"
            ),
            F.expr(
                f"coalesce(sum(size_bytes) FILTER (WHERE NOT is_file), 0) AS {total_alias}"
            ),
            F.bool_or("is_file").alias("has_files"),
        )
        .where("has_files AND tablespace_name IS NOT NULL")
        .drop("has_files")
    )


def _free_mib(allocated_bytes: str, occupied_bytes: str) -> Column:
    """Return allocated MiB minus occupied MiB, with the latter truncated to a whole number."""
    return F.expr(f"{allocated_bytes} / {MIB} - {occupied_bytes} div {MIB}")
