SELECT dbid, audit_tablespace,
       coalesce(list_sum([e.size_bytes FOR e IN data_files IF e.tablespace_name = audit_tablespace]), 0) / 1048576
           - trunc(coalesce(list_sum([e.size_bytes FOR e IN segments IF e.tablespace_name = audit_tablespace]), 0)
                   / 1048576) AS free_mib,
       CASE WHEN free_mib < 50 THEN 'truncate'
            WHEN audit_tablespace IN ('SYSTEM', 'SYSAUX') THEN 'delete_policy_1'
            ELSE 'delete_policy_2' END AS planned_action
FROM db_catalog
WHERE regexp_matches(audit_trail, 'DB|TRUE')
