-- The numbered tables of the HTML pages.
SELECT file_path, generate_subscripts(pieces, 1)::INTEGER AS table_no, unnest(pieces) AS markup
FROM (SELECT *, string_split(file_text, '<table ')[2:] AS pieces FROM host_files WHERE ends_with(file_path, '.html'))
