WITH marked AS (
    SELECT file_path, line_no,
           [nullif(trim(field, ' '), '') FOR field IN string_split(line[instr(line, '|') + 1:], ',')] AS f
    FROM $file_lines
    WHERE name LIKE '%.cap' AND contains(line, '|')
), judged AS (
    SELECT *, (len(f) = 6 AND regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
               AND strftime(try_strptime(f[5], '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = f[5] AND f[5] >= '0001'
               AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]*\.?[0-9]+'))) IS TRUE AS parse_ok,
           if(parse_ok, f, NULL) AS good
    FROM marked
)
SELECT file_path, line_no, parse_ok, good[1] AS record_tag, good[2] AS host_name, good[3]::BIGINT AS snap_id,
       good[4] AS instance_name, strptime(good[5], '%Y-%m-%d %H:%M') AS snap_time, good[6]::DOUBLE AS vcpu
FROM judged
