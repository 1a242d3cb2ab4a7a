WITH files AS (
    SELECT *, file_path[-3:] AS file_kind, strftime(mtime, '%Y-%m') AS bundle_month,
           file_text || if(file_text = '' OR ends_with(file_text, chr(10)), '', chr(10)) AS bundled,
           strlen(bundled) - strlen(replace(bundled, chr(10), '')) AS line_count
    FROM host_files
    WHERE file_text IS NOT NULL AND file_path[-4:] IN ('.log', '.lst', '.cap')
)
SELECT file_path, host_name, file_kind, bundle_month, strlen(file_text) AS byte_count, line_count,
       (sum(strlen(bundled)) OVER so_far - strlen(bundled))::BIGINT AS bytes_before,
       (sum(line_count) OVER so_far - line_count)::BIGINT AS lines_before, sha256(file_text) AS content_sha256
FROM files
WINDOW so_far AS (PARTITION BY host_name, file_kind, bundle_month ORDER BY mtime, file_path)
