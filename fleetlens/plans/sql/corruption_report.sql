SELECT dbid, db_name, found_in, e.*
FROM (
    SELECT dbid, db_name, 'backup' AS found_in, unnest(backup_blocks) AS e FROM db_catalog
    UNION ALL
    SELECT dbid, db_name, 'database', unnest(database_blocks) FROM db_catalog
)
WHERE e IS NOT NULL
