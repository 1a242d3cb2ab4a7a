SELECT dbid, tablespace_name, file_total / 1048576 AS allocated_mib, segment_total / 1048576 AS occupied_mib,
       allocated_mib - trunc(occupied_mib) AS free_mib
FROM $tablespaces
