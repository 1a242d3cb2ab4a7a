SELECT dbid, db_name, setting_name,
       if(regexp_full_match(setting_value, '[0-9]{1,18}'), (setting_value::BIGINT + 524288) // 1048576, NULL)
           AS size_mib
FROM (SELECT dbid, db_name, unnest(db_settings, recursive := true) FROM db_catalog)
WHERE setting_name IN (
    'sga_max_size', 'sga_target', 'pga_aggregate_limit', 'pga_aggregate_target', 'memory_max_target', 'memory_target'
)
