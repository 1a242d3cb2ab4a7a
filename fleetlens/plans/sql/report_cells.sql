SELECT file_path, table_no, row_no, generate_subscripts(cells, 1)::INTEGER AS cell_no, unnest(cells) AS cell_text
FROM $report_rows
