SELECT dbid,
       row_number() OVER (PARTITION BY dbid ORDER BY e.event_time, e.commit_scn, e.current_scn, place)::INTEGER
           AS event_no,
       db_name, e.*
FROM (
    SELECT dbid, db_name, unnest(standby_events) AS e, generate_subscripts(standby_events, 1) AS place FROM db_catalog
)
WHERE e IS NOT NULL
