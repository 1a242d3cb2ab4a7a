"""A small synthetic fleet, generated from a seed, with far more dirty data than a real one.

Only the schema constraints hold: keys are never null, and rows that share a key are exact duplicates. Values
come from small pools, so that ties and boundary cases are common. All names and texts, including the
deliberately corrupted ones, are synthetic test data.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from fleetlens.operators.memory import MEMORY_PARAMETERS
from fleetlens.operators.reports import OFFLOAD_STATISTICS, TRAFFIC_STATISTICS
from fleetlens.plans.defaults import AS_OF
from fleetlens.primitives.series import BLOCK_SIZE

_CUMULATIVE_STATS = {
    "time_model": ["DB CPU", "background cpu time", "DB time", "DB CPU "],
    "sysstat": [
        "DB time",
        "redo size",
        "physical read total bytes",
        "physical write total bytes",
        "logical read bytes from cache",
    ],
    "osstat": ["BUSY_TIME", "IDLE_TIME", "NUM_CPUS"],
    "event": [
        "direct path read",
        "direct path read temp",
        "Zeta",
        "alpha",
        "é",
        "log file sync",
        "",
    ],
    "pgastat": ["maximum PGA allocated"],
}
_IO_COLUMNS = [
    f"{size}_{op}_{unit}"
    for unit in ("megabytes", "reqs")
    for size in ("small", "large")
    for op in ("read", "write")
]
_HOSTS = ["a", "a", "B", "c", "é", "😀", "￮", "", None, "h" * 25, "h" * 26, 'x,"y|']
_EDGE_CASE_NUMBERS = [
    "NA",
    "",
    "-",
    ".",
    "1.",
    "1e3",
    "+1",
    " 1",
    "1 ",
    "１",
    "1\r",
    "NaN",
    "--1",
]
_EDGE_CASE_TIMES = [
    "2024-02-30 00:00",
    "2024-01-01 24:00",
    "2024-1-1 1:00",
    "0000-01-01 00:00",
    "2024-01-01T00:00",
    "",
]
# This wall-clock hour does not exist in the time zone of the test session.
_DST_GAP_HOUR = datetime(2023, 3, 12, 2)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate every table as a list of rows, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_workload_tables(rng)
        | _generate_admin_tables(rng)
        | _generate_stay_tables(rng)
        | {"host_files": _generate_host_files(rng)}
    )
    tables["host_files"] += _generate_connection_logs(
        rng
    ) + _generate_overlapping_spools(_RandomDataGenerator(seed))
    return tables | {"backup_piece_logs": _generate_backup_piece_logs(rng)}


class _RandomDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def or_null(self, value, null_rate: float = 0.08):
        return None if self.chance(null_rate) else value

    def some(self, factory, max_length: int):
        """Generate a list that may be null or empty and may contain nulls."""
        return self.or_null(
            [self.or_null(factory()) for _ in range(self.randint(0, max_length))]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def days_ago(self, *days: int) -> datetime:
        """Return a timestamp a whole number of days before the reporting time, with up to a microsecond of jitter."""
        return AS_OF - timedelta(
            days=self.choice(days), microseconds=self.pick(0, 0, 1, -1)
        )

    def number(self) -> str:
        return (
            self.choice(_EDGE_CASE_NUMBERS)
            if self.chance(0.1)
            else self.pick("1", "2.5", ".5", "-.25", "007", "0", "40")
        )

    def minute(self) -> str:
        if self.chance(0.12):
            return self.choice(_EDGE_CASE_TIMES)
        return self.pick(
            "2024-01-05 23:59",
            "2024-01-06 00:00",
            "2024-01-06 00:04",
            "2023-03-12 02:30",
        )

    def record(self, separator: str, fields: list[str]) -> str:
        """Join fields into a delimited line, occasionally with a missing or extra field."""
        return separator.join(
            self.pick(fields[:-1], [*fields, ""]) if self.chance(0.1) else fields
        )

    def text(self, lines: list[str]) -> str:
        line_endings = [self.pick("\n", "\n", "\r\n") for _ in lines[1:]] + [
            self.pick("", "\n", "\r\n", "\r", "\n\n")
        ]
        return "".join(line + ending for line, ending in zip(lines, line_endings))


def _generate_workload_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    tables = {
        name: []
        for name in (
            "db_snapshots",
            "db_instances",
            "counters",
            "io_counters",
            "sql_stats",
        )
    }
    start_times = [
        AS_OF - timedelta(days=days, hours=5) for days in (1, 1, 2, 3, 7, 30, 90, 300)
    ]
    for dbid, start_time in enumerate(
        [*start_times, _DST_GAP_HOUR - timedelta(hours=3)], 2**33
    ):
        first_snap_id = (
            BLOCK_SIZE - 12
            if dbid % 2**33 < 2
            else rng.pick(-12, BLOCK_SIZE - 12, 2**40)
        )
        for instance_number in (1, 2, 3):
            _add_instance(
                rng,
                tables,
                {"dbid": dbid, "instance_number": instance_number},
                first_snap_id,
                start_time,
            )
    return {name: rng.with_copies(rows) for name, rows in tables.items()}


def _add_instance(
    rng: _RandomDataGenerator,
    tables: dict,
    instance_key: dict,
    snap_id: int,
    snap_time: datetime,
) -> None:
    startup_times = [snap_time - timedelta(days=days) for days in (3, 2, 1)]
    for startup_time in startup_times:
        instance_name = f"DB{min(instance_key['instance_number'], 2)}"
        names = {
            "db_name": rng.or_null("DB"),
            "instance_name": rng.pick(
                instance_name,
                instance_name,
                instance_name,
                instance_name,
                "DB",
                "db1",
                "awr",
                "+ASM1",
                "",
                None,
            ),
            "host_name": (
                rng.choice(_HOSTS) if rng.chance(0.7) else f"own{instance_key['dbid']}"
            ),
        }
        if rng.chance(0.9):
            tables["db_instances"].append(
                instance_key | {"startup_time": startup_time} | names
            )

    startup_time, totals = startup_times[0], {}

    def advance_counter(
        counter_key: tuple, unit: int, null_rate: float = 0.05
    ) -> int | None:
        totals[counter_key] = (
            totals.get(counter_key, 0) + rng.pick(0, 1, 1, 5, 55, 110, 333, -3) * unit
        )
        return rng.or_null(totals[counter_key], null_rate)

    for _ in range(40):
        snap_id += rng.pick(2, 3, BLOCK_SIZE, 3 * BLOCK_SIZE) if rng.chance(0.06) else 1
        startup_time = rng.choice(startup_times) if rng.chance(0.08) else startup_time
        seconds = (
            rng.pick(0, -7200, 0.4, 899.5, 7200, 7200.000001, 3599.999)
            if rng.chance(0.25)
            else 3600
        )
        begin_time, snap_time = snap_time, snap_time + timedelta(seconds=seconds)
        key = instance_key | {"snap_id": snap_id}
        if rng.chance(0.95):
            times = {
                "startup_time": startup_time,
                "begin_interval_time": begin_time,
                "end_interval_time": snap_time,
            }
            status = {
                name: rng.pick(1, -1, None, *[0] * 27)
                for name in ("error_count", "snap_status")
            }
            export_id = (
                7 if rng.chance(0.05) else instance_key["dbid"] * 4 + rng.randrange(4)
            )
            export_metadata = {
                "export_id": export_id,
                "received_at": AS_OF - timedelta(hours=export_id % 4),
            }
            tables["db_snapshots"].append(key | times | status | export_metadata)

        for group, names in _CUMULATIVE_STATS.items():
            for name in names:
                unit = (
                    18_000_000 if group == "time_model" else rng.pick(18, 1800, 10**12)
                )
                values = {
                    "stat_value": advance_counter((group, name), unit),
                    "time_waited_micro": advance_counter((name,), 7),
                }
                if rng.chance(0.9):
                    tables["counters"].append(
                        key | {"stat_group": group, "stat_name": name} | values
                    )
        for name in rng.sample(MEMORY_PARAMETERS, 5):
            setting = rng.pick(
                "900", "1000", "0001", "9" * 18, "9" * 19, "512M", " 5", "5\n", "", None
            )
            tables["counters"].append(
                key
                | {"stat_group": "parameter", "stat_name": name, "text_value": setting}
            )
        for kind, name in rng.sample(
            [(k, n) for k in ("filetype", "function") for n in ("Log", "log", "A,B")], 5
        ):
            values = {
                column: advance_counter((kind, name, column), 18, 0.01)
                for column in _IO_COLUMNS
            }
            tables["io_counters"].append(
                key | {"io_kind": kind, "io_name": name} | values
            )
        for sql_id, plan_hash in rng.sample(
            [(s, p) for s in "aAbcdefghijké" for p in (0, 1, 2)], 2
        ):
            tables["sql_stats"].append(
                key
                | _generate_statement(rng)
                | {"sql_id": sql_id, "plan_hash_value": plan_hash}
            )


def _generate_statement(rng: _RandomDataGenerator) -> dict:
    metrics = "disk_reads sorts rows_processed buffer_gets fetches physical_read_bytes cell_uncompressed_bytes"
    return {
        "sql_profile": rng.pick(None, "", "profile"),
        "optimizer_cost": rng.or_null(5),
        "executions_delta": rng.or_null(rng.pick(0, 1, 2, 8, 200, -3)),
        **{
            f"{name}_time_delta": rng.or_null(rng.pick(0, 5000, 10**6, 2 * 10**6))
            for name in ("cpu", "elapsed")
        },
        **{
            f"{name}_delta": rng.or_null(rng.pick(0, 1, 3, 201, -1, 2**17, 10**15))
            for name in metrics.split()
        },
    }


def _generate_admin_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    dbids = range(2**33, 2**33 + 60)
    audit_records = [
        {
            "audit_id": audit_id,
            "dbid": rng.choice(dbids),
            "legacy_time": rng.or_null(rng.days_ago(1, 30, 60), 0.3),
            "event_time": rng.or_null(rng.days_ago(1, 30, 60), 0.3),
            "sql_text": rng.pick(None, "", "select\r\n1"),
        }
        for audit_id in range(80)
    ]
    backup_files = [
        _generate_backup_file(rng) | {"record_id": i, "dbid": rng.choice(dbids[:10])}
        for i in range(900)
    ]
    return {
        "db_catalog": [_generate_database(rng) | {"dbid": dbid} for dbid in dbids[1:]],
        "backup_files": rng.with_copies(backup_files),
        "audit_records": rng.with_copies(audit_records),
    }


def _generate_database(rng: _RandomDataGenerator) -> dict:
    def make_size_entry() -> dict:
        name = rng.pick("SYSTEM", "SYSAUX", "users", "USERS", None)
        return {
            "tablespace_name": name,
            "size_bytes": rng.pick(
                100 * 2**20, 50 * 2**20, 15 * 2**20, 2**19, -1, None
            ),
        }

    def make_block_range() -> dict:
        return {
            name: rng.pick(1, 2, None)
            for name in ("file_no", "block_no", "block_count")
        }

    def make_event() -> dict:
        sort_fields = {
            "event_time": rng.pick(AS_OF, _DST_GAP_HOUR, None),
            "commit_scn": rng.pick(1, 2, None),
        }
        return sort_fields | {
            "current_scn": rng.pick(1, None),
            "event_text": rng.pick("b", "a", None),
        }

    def make_setting() -> dict:
        value = rng.pick(
            "524288", "524287", "0", "6G", "9" * 18, "9" * 19, " 1", "-1", None
        )
        return {
            "setting_name": rng.pick(*MEMORY_PARAMETERS, "SGA_TARGET", None),
            "setting_value": value,
        }

    return {
        "db_name": rng.pick("DB", "db", "+ASM", "é", "😀", "￮", ""),
        "host_name": rng.choice(_HOSTS),
        "db_version": rng.pick("19.0", "19.0", "9.2", " 12", "x\n1", None),
        "timezone_version": rng.pick(4, 32, None),
        "app_name": rng.pick("a,b", "", None),
        "migration_flag": rng.pick("Y", None),
        "sga_gb": rng.pick(1, 16, None),
        "audit_trail": rng.pick("DB", "DB,EXTENDED", "TRUE", "db", "OS", None),
        "audit_tablespace": rng.pick("SYSTEM", "SYSAUX", "USERS", None),
        "change_tracking": rng.pick("ENABLED", "DISABLED", "enabled", "ENABLED ", None),
        "resetlogs_time": rng.pick(AS_OF, AS_OF, _DST_GAP_HOUR, None),
        "uses_catalog": rng.pick(True, False, None),
        "retention_days": rng.pick(1, 1, 15, None),
        "keep_time_days": rng.pick(15, 16, 30, 99, None),
        "recovery_window_days": rng.pick(15, 16, 30, None),
        "archive_pct_used": rng.pick(69, 70, None),
        "db_settings": rng.some(make_setting, 6),
        **{
            name: rng.some(make_size_entry, 8)
            for name in ("data_files", "free_space", "segments")
        },
        "filespaces": rng.some(
            lambda: {"filespace_type": rng.pick("API:DB", "JFS2", "api:", None)}, 3
        ),
        "backup_blocks": rng.some(make_block_range, 2),
        "database_blocks": rng.some(make_block_range, 2),
        "standby_progress": rng.pick(
            None, {}, {"read_scn": 5, "read_time": _DST_GAP_HOUR.replace(microsecond=9)}
        ),
        "standby_events": rng.some(make_event, 9),
        "standby_stats": rng.some(
            lambda: {
                "stat_name": rng.pick(" x", None),
                "stat_text": rng.pick("", None),
            },
            3,
        ),
    }


def _generate_backup_file(rng: _RandomDataGenerator) -> dict:
    if rng.chance(0.3):
        return {
            "file_kind": "archived_log",
            "log_thread": rng.pick(1, 2, None),
            "log_sequence": rng.or_null(rng.randrange(120)),
            "applied": rng.pick("YES", "YES", "NO", "yes", None),
            "resetlogs_time": rng.pick(AS_OF, _DST_GAP_HOUR, None),
        }
    days = rng.pick(1, 2, 3, 7, 15, 16, 30, 31, 90, 300, 325)
    start_time = (
        AS_OF
        - timedelta(days=days)
        + timedelta(seconds=rng.pick(0, 25259, 25260, 75659, 75660))
    )
    return {
        "file_kind": "piece",
        "start_time": rng.or_null(start_time, 0.03),
        "completion_time": rng.or_null(
            start_time + timedelta(hours=rng.pick(0, 0, 0.5, 3, 50, -3, -30)), 0.03
        ),
        "session_recid": rng.or_null(days),
        "session_stamp": rng.or_null(rng.randrange(3)),
        "backup_type": rng.pick("D", "I", "I", "L", None),
        "incremental_level": rng.pick(0, 1, None),
        "backup_mode": rng.pick("ONLINE", "OFFLINE", "OFFLINE", "offline", None),
        "media_kind": rng.pick("API", "API", "DISK", None),
        "piece_path": rng.pick(
            "/b/BDB_IL0_1", "/BDB_IL0/x", "bdb_il0", "plain", "/b/", None
        ),
        "keep_until": rng.or_null(rng.days_ago(0, -5), 0.7),
        "original_input_bytes": rng.pick(2**27, 2**30, 5, None),
        "output_bytes": rng.pick(2**27, None),
    }


def _generate_backup_piece_logs(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for record_id, thread in rng.sample(
        [(record_id, thread) for record_id in range(910) for thread in (1, 2)], 700
    ):
        first_seq = rng.randrange(34)
        last_seq = first_seq + rng.pick(0, 0, 1, 2, 5, -1)
        first_time, next_time = (
            AS_OF - timedelta(days=33 - seq + rng.pick(0, 0, 0, 3))
            for seq in (first_seq, last_seq + 1)
        )
        log_range = {
            "first_sequence": first_seq + BLOCK_SIZE - 20,
            "last_sequence": last_seq + BLOCK_SIZE - 20,
        }
        log_range |= {
            "first_time": first_time,
            "next_time": next_time,
            "resetlogs_time": rng.pick(AS_OF, AS_OF, _DST_GAP_HOUR),
        }
        values = {name: rng.or_null(value, 0.03) for name, value in log_range.items()}
        rows.append({"record_id": record_id, "log_thread": thread} | values)
    return rng.with_copies(rows)


def _generate_overlapping_spools(rng: _RandomDataGenerator) -> list[dict]:
    """Generate spool files, some with the same mtime, that contain duplicate and updated records for a few keys."""

    def make_record() -> str:
        snap_id = rng.pick("7", "007", "8")
        dbid = rng.pick(1, 1, 1, 2)
        secs = rng.pick(3600, 3600, 1800)
        return f"spooler|{snap_id}|{dbid}|A|20240130-08:00|{secs}|{rng.pick('', '0', '-0', '.5', '0.50', '9', 'NA')}"

    file_metadata = {"host_name": "spooler", "size_bytes": 500}
    return [
        {
            "file_path": f"/overlap/{i}.lst",
            "mtime": datetime(2024, 1, 30, i % 2),
            **file_metadata,
        }
        | {"file_text": rng.text([make_record() for _ in range(12)])}
        for i in range(4)
    ]


def _generate_connection_logs(rng: _RandomDataGenerator) -> list[dict]:
    def make_line() -> str:
        fields = [
            rng.pick(
                "02-JAN-2024 13:05:09", "12-MAR-2023 02:30:00", "29-FEB-2024 23:59:59"
            ),
            f"(SERVICE={rng.pick('s', 'S', ' s', 'a * b', '$1')})",
            "(ADDRESS=" + rng.pick("10.0.0.1", "é😀", "a\rb") + ")",
            "establish",
            rng.pick("0", "000", "12514", "9" * 9),
        ]
        invalid_times = [
            "02-Jan-2024 13:05:09",
            "30-FEB-2024 01:00:00",
            "02-JAN-2024 24:00:00",
            "02-XYZ-2024 01:00:00",
        ]
        invalid_values = [
            invalid_times,
            ["(SERVICE=)", "(SERVICE=a(b)"],
            ["(ADDRESS=a)b)"],
            ["status"],
            ["", "-1", "9" * 10, "0 "],
        ]
        if rng.chance(0.4):
            field_index = rng.randrange(5)
            fields[field_index] = rng.choice(invalid_values[field_index])
        return " * ".join(fields)

    paths = [
        f"/{folder}/clients/listener_{day}.log"
        for folder in range(3)
        for day in (20231230, 20240102, 20240230)
    ]
    file_metadata = {"host_name": "h1", "mtime": AS_OF, "size_bytes": 1}
    return [
        file_metadata
        | {"file_path": path, "file_text": rng.text([make_line() for _ in range(40)])}
        for path in paths
    ]


def _generate_host_files(rng: _RandomDataGenerator) -> list[dict]:
    def make_capture_line() -> str:
        snap_id = rng.pick("12", "12", " 012 ", "", "-1", "9" * 19)
        fields = [
            rng.pick("cpu", ""),
            rng.pick("h", " h|x ", ""),
            snap_id,
            "\tDB",
            rng.minute(),
            rng.number(),
        ]
        record = rng.pick("", "SQL> ") + "|" + rng.record(",", fields)
        return rng.pick(
            record, record, record, "", "ORA-1 ORA-2", " ORA-3 | ", "ora-4", "a b"
        )

    def make_spool_line() -> str:
        ids = [rng.pick("1", "01", "2", "2147483648", ""), rng.pick("5", " 6 ", "x")]
        period = [
            rng.pick("20240105-10:00", "20240105-10:000", "d", ""),
            rng.pick("3600", "3600", "1.5"),
        ]
        record = rng.record(
            "|",
            [
                rng.pick("h", " h", "H", "", "h" * 26),
                *ids,
                "😀" * 25,
                *period,
                rng.number(),
            ],
        )
        banner = rng.pick(
            "------ A ------",
            "------ - ------",
            "------ +ASM ------",
            "------ A B ------",
        )
        noise = rng.pick(
            "", " ", "---", "--- ", "instance_name", "it's", "INSTANCE_NAME"
        )
        return rng.pick(record, record, record, banner, noise, noise)

    def make_dstat_line() -> str:
        record = rng.record(
            ",",
            [rng.minute() + rng.pick(":00", ":59", ":60"), rng.number(), *["1"] * 9],
        )
        return rng.pick(record, record, record, "", "warning")

    def make_nfs_line() -> str:
        op_type = rng.pick("read", "read", "write", "write", "Read")
        return rng.record(",", [op_type, *[rng.number() for _ in range(4)]])

    def make_io_line() -> str:
        instance = rng.pick("MART1", "MART2", "STAGE", "STAGE ", "")
        return rng.record(
            ",", [instance, rng.minute() + ":00", rng.number(), rng.number()]
        )

    def make_listener_line() -> str:
        return rng.pick("", "connect 😀", " é ", "a\rb")

    text_by_path = {}
    file_names_by_factory = {
        make_capture_line: ["run.cap", ".cap", "run.CAP"],
        make_spool_line: ["redo.lst", "é.lst"],
        make_dstat_line: ["dstat_1.csv", "dstat_.csv", "dstatX1.csv", "dstat_/x.csv"],
        make_nfs_line: ["nfsiostats_1.csv", "xnfsiostats_1.csv"],
        make_io_line: ["rw_stats_1.csv"],
        make_listener_line: [
            f"listener_{day}.log"
            for day in (20240131, 20240101, 20231231, 20240230, 202401, "00000101")
        ],
    }
    for make_line, names in file_names_by_factory.items():
        for name in names:
            for folder in range(8):
                lines = [make_line() for _ in range(rng.pick(0, 1, 2, 25, 25, 25))]
                text_by_path[f"/{folder}/listener/{name}"] = rng.or_null(
                    rng.text(lines)
                )
    for path in [f"/{folder}/listener/nfsiostats_1.csv" for folder in range(5)]:
        text_by_path[path] = (
            text_by_path[path]
            and f"type,op_s,kB_s,kB_op,avg_exe_ms\n{text_by_path[path]}"
        )
    text_by_path |= {
        f"/reports/{i}.html": rng.or_null(_generate_report(rng), 0.03)
        for i in range(120)
    }

    names = "x_Purge_DIAG Show_PB locked_sessions.txt lockedXsessions a.trc a.TRC a.trm a.aud a.log".split()
    names += [
        "tsm_archive.1.log",
        "tsm_archive..log.gz",
        "tsm_archive.log",
        "a\n.trc",
        "",
    ]
    folders = ["logs", "trace", "audit", "cdump", "housekeeping", "tsm", "old trace"]
    text_by_path |= dict.fromkeys(
        f"/{i}/{folder}/{name}"
        for i in range(3)
        for folder in folders
        for name in names
    )
    jobs = ["A.full.1", "A.x_backup_archivelog.1", "A..1", "A.b.c.d", "a.full.1"]
    text_by_path |= dict.fromkeys(
        [
            *[f"/{i}/rman_backup.{job}.log" for i in range(60) for job in jobs],
            "a.trc",
            "cdump/x",
        ]
    )

    return [
        {
            "file_path": path,
            "host_name": rng.pick("h1", "h1", "H/2 é"),
            "mtime": rng.days_ago(-1, 0, 8, 16, 31, 32, 36, 61, 66),
            "size_bytes": rng.randrange(100),
            "file_text": text,
        }
        for path, text in text_by_path.items()
    ]


def _generate_report(rng: _RandomDataGenerator) -> str:
    error_rate = rng.pick(0, 0, 0.03, 0.15)

    def render_cell(tag: str, text: str) -> str:
        if rng.chance(error_rate):
            text = rng.pick(
                "####",
                "",
                "&#160;",
                "1 < 2",
                "-3",
                f"<b>{text}</b>",
                f"{text}\n",
                "<td>",
            )
        return f"<{tag}{rng.pick('', ' class=c')}>{rng.pick('', '  ')}{text}</{tag}>"

    def render_table(summary: str, header: list[str], *rows: list[str]) -> list[str]:
        opening_tag = "<table\t" if rng.chance(error_rate / 2) else "<table "
        lines = [
            f'{opening_tag}summary="{summary}">',
            "<tr>" + "".join(render_cell("th", text) for text in header) + "</tr>",
        ]
        for row in rows:
            closing_tag = "" if rng.chance(error_rate) else "</tr>"
            lines.append(
                "<tr class=r>"
                + "".join(render_cell("td", text) for text in row)
                + closing_tag
            )
        return [] if rng.chance(error_rate) else [*lines, "</table>"]

    def render_activity_table(kind: str) -> list[str]:
        names = [
            *TRAFFIC_STATISTICS.values(),
            *rng.choices([*OFFLOAD_STATISTICS.values(), "physical read"], k=4),
        ]
        totals = ["1,800", "3", "0", *["9" * 20] * bool(error_rate)]
        rows = [
            [name, rng.choice(totals), "1,000.50", "0.25"]
            for name in rng.sample(names, len(names))
        ]
        return render_table(
            f"This table displays {kind}Instance activity statistics",
            ["Statistic", "Total"],
            *rows,
        )

    title = f"<title>Report DB: D{rng.randrange(3)} , Inst: i, Snaps: {rng.randrange(9)}-9</title>"
    if rng.chance(2 * error_rate):
        title = rng.pick(
            "",
            f"\n{title}",
            *[f"<title>{text}</title>" for text in ("a: b: c", ":::", "a,b:c:d:e:f")],
        )
    sections = [
        render_table(
            "database",
            ["DB Name", "DB Id", "Unique Name", "Instance", "Inst num", "Startup Time"],
            [
                "D|B",
                "4,000,000,000",
                "u",
                "i 1",
                rng.pick("1", "2"),
                rng.pick("12-Mar-23 02:30", "01-Jan-99 00:00"),
            ],
        ),
        render_table(
            "host",
            ["Host Name", "Platform", "CPUs", "Cores", "Sockets", "Memory (GB)"],
            [
                rng.pick("h 1", "H1"),
                "Linux x86 64-bit",
                rng.pick("1 6", "8"),
                "4",
                "2",
                "1,024.00",
            ],
        ),
        render_table(
            "snapshots",
            ["", "Snap Id", "Snap Time", "Sessions", "Cursors/Session"],
            ["End Snap:", "11", "29-Feb-24 11:00:00"],
            [
                "Begin Snap:",
                "10",
                (
                    "29-Feb-23 10:00:00"
                    if rng.chance(error_rate)
                    else "29-Feb-24 10:00:00"
                ),
            ],
            [
                "Elapsed:",
                "&#160;",
                rng.pick("60.00 (mins)", "30.00 (mins)", "0.00 (mins)"),
            ],
            ["DB Time:", "&#160;", rng.pick("1,234.50 (mins)", ".50 (mins)")],
        ),
        render_table(
            "memory",
            ["", "Begin", "End"],
            ["Host Mem (MB):", "1.0", "1.0"],
            ["SGA use (MB):", "1,000.0", rng.pick("900.0", "", "2,000.0")],
            ["PGA use (MB):", "900.5", "1,200.5"],
        ),
        render_activity_table("key "),
        render_activity_table(rng.pick("", "non-key ")),
        render_table("Tablespace IO Stats", ["Tablespace"], ["<thead>x"]),
        render_activity_table(""),
    ]
    if rng.chance(2 * error_rate):
        rng.shuffle(sections)
    text = rng.text(
        [f"<html>{title}", *[line for section in sections for line in section]]
    )
    return (
        text[: rng.pick(0, rng.randrange(len(text)))]
        if rng.chance(2 * error_rate)
        else text
    )


def _generate_stay_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_timestamp() -> datetime | None:
        if rng.chance(0.03):
            return rng.pick(
                datetime(1999, 5, 5), datetime(2000, 1, 1), datetime(3001, 1, 1)
            )
        return rng.or_null(datetime(2023, 3, rng.randint(8, 16), rng.pick(0, 0, 0, 2)))

    def make_amount() -> Decimal | None:
        return rng.pick(Decimal("0.00"), Decimal("5.25"), Decimal("80.00"), None, None)

    def make_code() -> str | None:
        return rng.pick("A", "a", "B", None)

    def make_stay() -> dict:
        def make_override() -> dict:
            codes = {"service_code": make_code(), "tariff_code": make_code()}
            return codes | {
                "start_at": make_timestamp(),
                "end_at": make_timestamp(),
                "rate": make_amount(),
                "entered_price": make_amount(),
            }

        return {
            "source_stay_id": rng.randrange(60),
            "stay_id": rng.or_null(rng.randrange(70)),
            "id_source": rng.pick("HM", "HM", "HM", "hm", None),
            "site_id": rng.pick(1, 2, None),
            "start_at": rng.pick(make_timestamp(), datetime(2023, 3, 1, 5)),
            "end_at": rng.pick(make_timestamp(), None, None),
            "stay_class": rng.pick(0, 1, 1, 1, None),
            "overrides": rng.some(make_override, 40),
        }

    def make_service() -> dict:
        return {
            "source_stay_id": rng.or_null(rng.randrange(60)),
            "service_id": rng.or_null(rng.randrange(-2, 12)),
            "tariff_id": rng.or_null(rng.randrange(3)),
            "service_type": "HOTE" if rng.chance(0.9) else rng.pick("hote", None),
            "start_at": make_timestamp(),
            "end_at": make_timestamp(),
            **{
                name: make_amount()
                for name in ("rate", "entered_price", "discount", "discount_pct")
            },
            "inserted_at": rng.or_null(rng.days_ago(30, 40, 40, 40, 40)),
            "inserted_by": rng.pick("a", "B", "😀", "￮", None),
            "updated_by": rng.pick("", "z", None),
        }

    def make_catalog_entry(entry_id: int) -> dict:
        attributes = {
            "entry_kind": rng.pick("service", "tariff", "tariff"),
            "site_id": rng.pick(1, 2, None),
        }
        validity_period = {
            "valid_from": make_timestamp(),
            "valid_to": rng.pick(make_timestamp(), None),
        }
        return (
            {"entry_id": entry_id, "entry_code": make_code()}
            | attributes
            | validity_period
        )

    return {
        "stays": rng.with_copies([make_stay() for _ in range(80)]),
        "stay_services": rng.with_copies([make_service() for _ in range(400)]),
        "price_catalog": [make_catalog_entry(entry_id) for entry_id in range(100, 150)],
    }
