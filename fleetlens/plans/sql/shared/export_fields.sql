-- The field of each record and column of the metric exports, or null where it is missing.
WITH lines AS (
    SELECT file_path, name, line_no, line,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN [trim(raw, ' ') FOR raw IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)]] AS fields
    FROM $file_lines
    WHERE line <> '' AND regexp_full_match(name, '(?s)(nfsiostats|rw_stats)_.*\.csv')
), headers AS (
    SELECT file_path, arg_min(line, line_no) AS header, arg_min(fields, line_no) AS names FROM lines GROUP BY file_path
)
SELECT file_path, name, line_no::BIGINT AS line_no, column_name,
       nullif(nullif(fields[list_position(names, column_name)], ''), 'NA') AS field
FROM lines JOIN (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers) USING (file_path)
WHERE line <> header
