SELECT dbid, tablespace_name, db_name, host_name, file_total::BIGINT AS allocated_bytes,
       free_total::BIGINT AS free_bytes,
       round((20000 * (file_total - free_total) // nullif(file_total, 0)) / 2) / 100 AS percent_used
FROM $tablespaces
WHERE file_total > 0 AND percent_used > 85
