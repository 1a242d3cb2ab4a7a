WITH activity AS (
    SELECT file_path, min(table_no) AS table_no
    FROM $report_tables
    WHERE regexp_matches(markup, 'This table displays (non-key )?Instance activity statistics|Tablespace IO Stats')
    GROUP BY ALL
    HAVING NOT contains(arg_min(markup, table_no), 'Tablespace IO Stats')
)
SELECT file_path, row_no, cells[1] AS stat_name, try_cast(cells[2] AS BIGINT) AS total,
       try_cast(cells[3] AS DOUBLE) AS per_second, try_cast(cells[4] AS DOUBLE) AS per_trans
FROM $report_rows JOIN activity USING (file_path, table_no)
WHERE len(cells) = 4 AND regexp_full_match(cells[2], '[0-9]+')
  AND regexp_full_match(cells[3], '[0-9]+\.[0-9]+') AND regexp_full_match(cells[4], '[0-9]+\.[0-9]+')
