WITH lines AS (
    SELECT *, list(line) OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next
    FROM $file_lines
    WHERE name LIKE '%.cap'
), faulty AS (
    SELECT lines.* FROM lines JOIN $capture_to_csv USING (file_path, line_no) WHERE NOT parse_ok
), unwrapped AS (
    SELECT file_path, line_no, n, string_split(array_to_string(next[:n], '')[instr(line, '|') + 1:], ',') AS parts
    FROM faulty, range(1, 5) AS counts(n)
    WHERE n <= len(next) AND [l FOR l IN next[2:n] IF l = '' OR contains(l, '|')] = []
      AND [l FOR l IN next[2:n - 1] IF length(l) <> length(line)] = []
), readings AS (
    SELECT *, len(parts) = 7 AND regexp_full_match(parts[6] || ',' || parts[7], ' *-?[0-9]*,[0-9]+ *') AS has_comma,
           [nullif(trim(p, ' '), '') FOR p IN if(has_comma, parts[:5] || [parts[6] || '.' || parts[7]], parts)] AS f
    FROM unwrapped
), best AS (
    SELECT *, concat_ws(' and ', if(n > 1, 'unwrapped', NULL), if(has_comma, 'decimal comma', NULL)) AS repair
    FROM readings
    WHERE len(f) = 6 AND regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
      AND strftime(try_strptime(f[5], '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = f[5] AND f[5] >= '0001'
      AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]*\.?[0-9]+'))
    QUALIFY n = max(n) OVER (PARTITION BY file_path, line_no)
)
SELECT file_path, line_no, repair, n::INTEGER AS line_count, f[1] AS record_tag, f[2] AS host_name,
       f[3]::BIGINT AS snap_id, f[4] AS instance_name, strptime(f[5], '%Y-%m-%d %H:%M') AS snap_time,
       f[6]::DOUBLE AS vcpu
FROM faulty LEFT JOIN best USING (file_path, line_no)
