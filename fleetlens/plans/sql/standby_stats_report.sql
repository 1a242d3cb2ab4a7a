SELECT dbid, db_name, e.* FROM (SELECT dbid, db_name, unnest(standby_stats) AS e FROM db_catalog) WHERE e IS NOT NULL
