WITH read_tables AS (
    SELECT *, table_no = min(table_no) OVER (PARTITION BY file_path, section_kind) AS is_first
    FROM $report_sections
    WHERE is_read
), read_rows AS (
    SELECT * FROM read_tables JOIN $report_rows USING (file_path, table_no)
), headed AS (
    SELECT file_path, section_kind, unnest(header.cells) AS label, unnest(body.cells) AS cell,
           generate_subscripts(header.cells, 1) AS place
    FROM read_rows header JOIN read_rows body USING (file_path, table_no, section_kind)
    WHERE header.is_first AND header.row_no = 1 AND body.row_no = 2
), found AS (
    SELECT file_path, label, cell, place FROM headed WHERE section_kind = 'database'
    UNION ALL
    SELECT file_path, 'host ' || label, replace(cell, ' ', ''), place FROM headed WHERE section_kind = 'host'
    UNION ALL
    SELECT file_path, unnest([cells[1] || ' id', cells[1]]),
           unnest([cells[2], replace(cells[3], ' (mins)', '')]), row_no
    FROM read_rows WHERE section_kind = 'snapshot' AND is_first
    UNION ALL
    SELECT file_path, unnest([cells[1] || ' begin', cells[1] || ' end']), unnest([cells[2], cells[3]]),
           table_no * 1000000 + row_no
    FROM read_rows WHERE cells[1] IN ('SGA use (MB):', 'PGA use (MB):')
    UNION ALL
    SELECT file_path, 'total ' || stat_name, total::VARCHAR, row_no FROM $report_activity_stats
), firsts AS (
    SELECT file_path, label, first(cell ORDER BY place) AS cell FROM found WHERE label IS NOT NULL GROUP BY ALL
), typed AS (
    SELECT file_path,
           map(list(label), list(nullif(cell, ''))) AS texts,
           map(list(label), list(if(regexp_full_match(cell, '[0-9]+'), try_cast(cell AS BIGINT), NULL))) AS integers,
           map(list(label), list(if(regexp_full_match(cell, '-?[0-9]*\.?[0-9]+'), try_cast(cell AS DOUBLE), NULL)))
               AS decimals,
           map(list(label), list(if(regexp_full_match(cell, '\d\d-\w{3}-\d\d [\d:]+'), cell[:7] || '20' || cell[8:],
                                    NULL))) AS times
    FROM firsts
    GROUP BY ALL
), reports AS (
    SELECT file_path, report_key, texts['DB Name'] AS db_name, integers['DB Id'] AS dbid,
           texts['Instance'] AS instance_name, try_cast(integers['Inst num'] AS INTEGER) AS instance_number,
           try_strptime(times['Startup Time'], '%d-%b-%Y %H:%M') AS startup_time,
           texts['host Host Name'] AS host_name, texts['host Platform'] AS platform,
           try_cast(integers['host CPUs'] AS INTEGER) AS cpus, try_cast(integers['host Cores'] AS INTEGER) AS cores,
           try_cast(integers['host Sockets'] AS INTEGER) AS sockets, decimals['host Memory (GB)'] AS memory_gb,
           integers['Begin Snap: id'] AS begin_snap, try_strptime(times['Begin Snap:'], '%d-%b-%Y %X') AS begin_time,
           integers['End Snap: id'] AS end_snap, try_strptime(times['End Snap:'], '%d-%b-%Y %X') AS end_time,
           decimals['Elapsed:'] AS elapsed_min, decimals['DB Time:'] AS db_time_min,
           greatest(decimals['SGA use (MB): begin'], decimals['SGA use (MB): end']) AS sga_mb,
           greatest(decimals['PGA use (MB): begin'], decimals['PGA use (MB): end']) AS pga_mb,
           integers['total physical read total bytes'] AS read_bytes,
           integers['total physical write total bytes'] AS write_bytes,
           integers['total bytes sent via SQL*Net to client'] AS sent_bytes
    FROM $report_keys LEFT JOIN typed USING (file_path)
    WHERE file_text <> ''
)
SELECT *, file_path IN (SELECT file_path FROM reports WHERE COLUMNS(*) IS NOT NULL) AS parse_ok FROM reports
