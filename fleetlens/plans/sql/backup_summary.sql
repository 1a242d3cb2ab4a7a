SELECT dbid, session_recid, session_stamp, backup_type, incremental_level,
       round((200 * sum(original_input_bytes) // 1073741824) / 2) / 100 AS input_gib,
       round((200 * sum(output_bytes) // 1073741824) / 2) / 100 AS output_gib,
       date_trunc('hour', min(start_time)) AS start_hour, date_trunc('hour', max(completion_time)) AS end_hour
FROM $pieces
WHERE backup_type <> 'L'
GROUP BY ALL
