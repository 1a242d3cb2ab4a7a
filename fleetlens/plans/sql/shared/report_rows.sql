-- The numbered closed rows of each table, as lists of cell texts.
SELECT file_path, table_no, row_no::INTEGER AS row_no,
       [trim(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), ',', ''), ' ')
        FOR cell IN regexp_extract_all(row_markup, '(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>', 1)] AS cells
FROM (
    SELECT file_path, table_no, generate_subscripts(found, 1) AS row_no, unnest(found) AS row_markup
    FROM (SELECT *, regexp_extract_all(markup, '(?s)<tr.*?</tr>') AS found FROM $report_tables)
)
