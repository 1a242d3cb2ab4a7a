WITH anchors AS (
    SELECT dbid, max(started) AS anchor_time
    FROM $full_backups JOIN db_catalog USING (dbid)
    WHERE ended <= TIMESTAMP '2024-01-31' - to_days(retention_days)
    GROUP BY ALL
)
SELECT record_id, dbid, piece_path, completion_time, anchor_time
FROM $pieces JOIN anchors USING (dbid)
WHERE completion_time < anchor_time AND (keep_until > TIMESTAMP '2024-01-31') IS NOT TRUE
