SELECT dbid, row_number() OVER (ORDER BY line, dbid) AS line_no, line
FROM (
    SELECT dbid, concat(db_name, migration_flag, db_version, ',', app_name, ',,', sga_gb, ',', pga_gb) AS line
    FROM db_catalog
)
