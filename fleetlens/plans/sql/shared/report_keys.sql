-- The HTML pages with the key from their title.
SELECT file_path, mtime, file_text,
       trim(split_part(title[2], ',', 1), ' ') || '_' || trim(split_part(title[3], ',', 1), ' ') || '_'
           || trim(split_part(title[4], ',', 1), ' ') AS report_key
FROM (
    SELECT *, string_split(regexp_extract(split_part(file_text, chr(10), 1), '<title>(.*?)</title>', 1), ':') AS title
    FROM host_files
    WHERE ends_with(file_path, '.html')
)
