-- The records of the redo spools that meet the redo table's rules, with their origin.
WITH records AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, '|')] AS f FROM $file_lines WHERE name LIKE '%.lst'
)
SELECT f[1] AS host_name, f[4] AS instance_name, try_cast(f[2] AS INTEGER) AS end_snap,
       try_cast(f[3] AS BIGINT) AS dbid, f[5] AS snap_date, try_cast(f[6] AS INTEGER) AS snap_interval_s,
       try_cast(f[7] AS DOUBLE) / 1048576 AS redo_mo_s, mtime, file_path, line_no
FROM records
WHERE len(f) = 7 AND length(f[1]) BETWEEN 1 AND 25 AND length(f[4]) BETWEEN 1 AND 25 AND length(f[5]) BETWEEN 1 AND 14
  AND regexp_full_match(f[2] || f[3] || f[6], '[0-9]+') AND regexp_full_match(f[7], '(-?[0-9]*\.?[0-9]+)?')
  AND end_snap IS NOT NULL AND dbid IS NOT NULL AND snap_interval_s IS NOT NULL
