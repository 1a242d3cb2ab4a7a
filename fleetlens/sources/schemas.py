"""Schemas and key columns of the input tables.

Collectors may deliver a row more than once. Rows with the same key are duplicates.
"""

INSTANCE_KEY = ("dbid", "instance_number")
SNAPSHOT_KEY = (*INSTANCE_KEY, "snap_id")
RUN_KEY = (*INSTANCE_KEY, "startup_time")
STATISTIC_KEY = ("stat_group", "stat_name")

# Partition column for tables partitioned by database. It is not part of the table schema.
BUCKET = "db_bucket"

# Tables in which each row belongs to a single snapshot.
FACT_TABLES = ("counters", "io_counters", "sql_stats")

KEYS = {
    "db_snapshots": SNAPSHOT_KEY,
    "db_instances": RUN_KEY,
    "counters": (*STATISTIC_KEY, *SNAPSHOT_KEY),
    "io_counters": ("io_kind", "io_name", *SNAPSHOT_KEY),
    "sql_stats": ("sql_id", "plan_hash_value", *SNAPSHOT_KEY),
}

_TABLESPACE_SIZES_TYPE = "array<struct<tablespace_name: string, size_bytes: bigint>>"
_BLOCK_RANGES_TYPE = (
    "array<struct<file_no: bigint, block_no: bigint, block_count: bigint>>"
)

SCHEMAS = {
    "db_snapshots": """
        dbid bigint, instance_number int, snap_id bigint, startup_time timestamp_ntz,
        begin_interval_time timestamp_ntz, end_interval_time timestamp_ntz,
        error_count int, snap_status int, export_id bigint, received_at timestamp_ntz""",
    "db_instances": """
        dbid bigint, instance_number int, startup_time timestamp_ntz,
        db_name string, instance_name string, host_name string""",
    "counters": """
        dbid bigint, instance_number int, snap_id bigint, stat_group string, stat_name string,
        stat_value bigint, time_waited_micro bigint, text_value string""",
    "io_counters": """
        dbid bigint, instance_number int, snap_id bigint, io_kind string, io_name string,
        small_read_megabytes bigint, small_write_megabytes bigint,
        large_read_megabytes bigint, large_write_megabytes bigint,
        small_read_reqs bigint, small_write_reqs bigint, large_read_reqs bigint, large_write_reqs bigint""",
    "sql_stats": """
        dbid bigint, instance_number int, snap_id bigint, sql_id string, plan_hash_value bigint,
        sql_profile string, optimizer_cost bigint, executions_delta bigint, disk_reads_delta bigint,
        sorts_delta bigint, rows_processed_delta bigint, buffer_gets_delta bigint, fetches_delta bigint,
        cpu_time_delta bigint, elapsed_time_delta bigint, physical_read_bytes_delta bigint,
        cell_uncompressed_bytes_delta bigint""",
    "db_catalog": f"""
        dbid bigint, db_name string, host_name string, db_version string, timezone_version int,
        app_name string, migration_flag string, sga_gb int, pga_gb int,
        audit_trail string, audit_tablespace string, change_tracking string, resetlogs_time timestamp_ntz,
        uses_catalog boolean, retention_days int, keep_time_days int, recovery_window_days int,
        archive_pct_used int,
        db_settings array<struct<setting_name: string, setting_value: string>>,
        data_files {_TABLESPACE_SIZES_TYPE}, free_space {_TABLESPACE_SIZES_TYPE}, segments {_TABLESPACE_SIZES_TYPE},
        filespaces array<struct<filespace_name: string, filespace_type: string>>,
        backup_blocks {_BLOCK_RANGES_TYPE}, database_blocks {_BLOCK_RANGES_TYPE},
        standby_progress struct<
            applied_scn: bigint, applied_time: timestamp_ntz, read_scn: bigint, read_time: timestamp_ntz,
            newest_scn: bigint, newest_time: timestamp_ntz>,
        standby_events array<struct<
            event_time: timestamp_ntz, commit_scn: bigint, current_scn: bigint,
            event_text: string, event_status: string>>,
        standby_stats array<struct<stat_name: string, stat_text: string, stat_unit: string>>""",
    "backup_files": """
        record_id bigint, dbid bigint, file_kind string, completion_time timestamp_ntz,
        start_time timestamp_ntz, session_recid bigint, session_stamp bigint, backup_type string,
        incremental_level int, backup_mode string, media_kind string, piece_path string,
        keep_until timestamp_ntz, original_input_bytes bigint, output_bytes bigint,
        log_thread int, log_sequence bigint, applied string, resetlogs_time timestamp_ntz""",
    "backup_piece_logs": """
        record_id bigint, log_thread int, resetlogs_time timestamp_ntz, first_sequence bigint, last_sequence bigint,
        first_time timestamp_ntz, next_time timestamp_ntz""",
    "audit_records": """
        audit_id bigint, dbid bigint, legacy_time timestamp_ntz, event_time timestamp_ntz,
        user_name string, action_name string, return_code int, sql_text string""",
    "host_files": """
        file_path string, host_name string, mtime timestamp_ntz, size_bytes bigint, file_text string""",
    "stays": """
        source_stay_id bigint, stay_id bigint, id_source string, site_id bigint,
        start_at timestamp_ntz, end_at timestamp_ntz, stay_class int,
        overrides array<struct<
            service_code: string, tariff_code: string, start_at: timestamp_ntz, end_at: timestamp_ntz,
            rate: decimal(18, 2), entered_price: decimal(18, 2)>>""",
    "stay_services": """
        source_stay_id bigint, service_id bigint, tariff_id bigint, service_type string,
        start_at timestamp_ntz, end_at timestamp_ntz, rate decimal(18, 2), entered_price decimal(18, 2),
        discount decimal(18, 2), discount_pct decimal(18, 2),
        inserted_at timestamp_ntz, updated_at timestamp_ntz, inserted_by string, updated_by string""",
    "price_catalog": """
        entry_id bigint, entry_kind string, site_id bigint, entry_code string,
        valid_from timestamp_ntz, valid_to timestamp_ntz""",
}


def table_path(folder: str, table_name: str) -> str:
    """Return a table's path in a data folder, which may be a single Parquet file or a folder of Parquet files."""
    return f"{folder}/{table_name}.parquet"
