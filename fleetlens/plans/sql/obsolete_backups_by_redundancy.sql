WITH anchors AS (
    SELECT dbid, list(started ORDER BY started DESC)[2] AS anchor_time FROM $full_backups GROUP BY ALL
)
SELECT record_id, dbid, piece_path, completion_time, anchor_time
FROM $pieces JOIN anchors USING (dbid)
WHERE completion_time < anchor_time AND (keep_until > TIMESTAMP '2024-01-31') IS NOT TRUE
