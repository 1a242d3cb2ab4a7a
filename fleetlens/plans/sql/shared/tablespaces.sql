-- The bytes in the data files, free extents and segments of each tablespace that has data files.
SELECT dbid, tablespace_name, db_name, host_name,
       coalesce(list_sum([e.size_bytes FOR e IN data_files IF e.tablespace_name = tablespace_name]), 0) AS file_total,
       coalesce(list_sum([e.size_bytes FOR e IN free_space IF e.tablespace_name = tablespace_name]), 0) AS free_total,
       coalesce(list_sum([e.size_bytes FOR e IN segments IF e.tablespace_name = tablespace_name]), 0) AS segment_total
FROM (SELECT *, unnest(list_distinct([e.tablespace_name FOR e IN data_files])) AS tablespace_name FROM db_catalog)
