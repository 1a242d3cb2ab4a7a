WITH labelled AS (
    SELECT *, if(regexp_full_match(line, '-{6} [^ ]+ -{6}'), split_part(line, ' ', 2), NULL) AS banner,
           last_value(banner IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no) AS source_name
    FROM $file_lines
    WHERE name LIKE '%.lst'
)
SELECT file_path, line_no, host_name, source_name, line
FROM labelled
WHERE banner IS NULL AND NOT contains(source_name, 'ASM') AND trim(line, '-') <> ''
  AND NOT contains(line, 'instance_name') AND NOT contains(line, '''')
