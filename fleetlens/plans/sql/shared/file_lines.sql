-- The numbered lines of every file.
SELECT file_path, host_name, mtime, name, line_no::INTEGER AS line_no, line
FROM (
    SELECT file_path, host_name, mtime, name, len(pieces) AS piece_count,
           unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS pieces FROM $named_files)
)
WHERE line_no < piece_count OR line <> ''
