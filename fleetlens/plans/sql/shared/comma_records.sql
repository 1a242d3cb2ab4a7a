-- The lines of the CSV files, with their fields as texts, as plain decimals and as times.
SELECT *, string_split(line, ',') AS texts,
       [if(regexp_full_match(t, '-?[0-9]*\.?[0-9]+'), try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS numbers,
       [if(strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t AND length(t) = 19 AND t >= '0001',
           try_cast(t AS TIMESTAMP), NULL) FOR t IN texts] AS times
FROM $file_lines
WHERE ends_with(name, '.csv')
