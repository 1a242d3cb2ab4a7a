WITH kinds AS (
    SELECT file_path, table_no, CASE
        WHEN contains(markup, 'Tablespace IO Stats') THEN 'stop'
        WHEN regexp_matches(markup, 'DB Name.*Inst num.*Startup Time') THEN 'database'
        WHEN regexp_matches(markup, 'Host Name.*Platform.*CPUs.*Cores.*Sockets') THEN 'host'
        WHEN regexp_matches(markup, 'Snap Id.*Snap Time.*Sessions.*Cursors/Session') THEN 'snapshot'
        WHEN markup LIKE '%Host Mem%SGA use%PGA use%' THEN 'memory'
        WHEN regexp_matches(markup, 'This table displays (non-key )?Instance activity statistics') THEN 'activity'
        ELSE 'other' END AS section_kind
    FROM $report_tables
)
SELECT *, count(*) FILTER (section_kind = 'stop') OVER (report ROWS UNBOUNDED PRECEDING) = 0
      AND count(*) FILTER (section_kind = 'activity') OVER (report ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
       AS is_read
FROM kinds
WINDOW report AS (PARTITION BY file_path ORDER BY table_no)
