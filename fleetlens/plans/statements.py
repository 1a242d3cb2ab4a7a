"""Jobs that analyze SQL statements and their execution plans."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import Period
from fleetlens.operators import comparison, statements
from fleetlens.plans.defaults import AFTERNOON, MORNING
from fleetlens.sources.tables import DbidFilter, FleetTables


def sql_exec_history(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_id: str | None = None,
    instance_number: int | None = None,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return the plan, cost and execution statistics of one or all statements for each snapshot in which they ran."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    filtered_stats = statements.filter_statements(
        tables["sql_stats"], sql_id, instance_number
    )
    return statements.build_execution_history(filtered_stats, tables["db_snapshots"])


def sql_plan_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_id: str | None = None,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute rows, reads and time per execution, to compare a statement's plans across snapshots."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    filtered_stats = statements.filter_statements(tables["sql_stats"], sql_id)
    return statements.compute_work_per_execution(filtered_stats, tables["db_snapshots"])


def sql_io_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_id: str | None = None,
    instance_number: int | None = None,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Compute MiB read, fetches and storage-cell bytes per execution for each statement, plan and snapshot."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    filtered_stats = statements.filter_statements(
        tables["sql_stats"], sql_id, instance_number
    )
    return statements.compute_io_per_execution(filtered_stats, tables["db_snapshots"])


def top_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Return each database's top statements by elapsed time, to identify tuning candidates."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return statements.get_top_statements_by_elapsed_time(
        tables.exactly("sql_stats"), limit
    )


def sql_plan_regressions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_slowdown: float = 2,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Find statements whose current plan is at least ``min_slowdown`` times slower than a previous plan."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return statements.find_plan_regressions(tables.exactly("sql_stats"), min_slowdown)


def statement_period_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    before: Period = MORNING,
    after: Period = AFTERNOON,
    limit: int = 10,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Find the statements whose load grew most between two periods, and whether they ran more often or more slowly."""
    tables = FleetTables(spark, data_dir, dbids)
    period_views = tables.during(before), tables.during(after)
    period_stats = [
        comparison.get_statement_stats(view["sql_stats"], view["db_snapshots"])
        for view in period_views
    ]
    return comparison.compare_statements(*period_stats, limit)


def distinct_statements_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    dbids: DbidFilter = None,
) -> DataFrame:
    """Estimate the daily number of distinct statements and plans across the fleet."""
    tables = FleetTables(spark, data_dir, dbids).during(period)
    return statements.estimate_daily_distinct_counts(
        tables["sql_stats"], tables["db_snapshots"]
    )
