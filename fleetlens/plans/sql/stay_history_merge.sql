WITH early_services AS MATERIALIZED (
    SELECT * FROM stay_services WHERE inserted_at < TIMESTAMP '2024-01-01'
), first_state AS MATERIALIZED (
    WITH stay_services AS (SELECT * FROM early_services) SELECT * FROM $stay_price_history
), final_state AS MATERIALIZED $stay_price_history,
tallies AS (
    SELECT stay_id, 'before' AS tally FROM first_state
    UNION ALL SELECT stay_id, 'after' FROM final_state
    UNION ALL SELECT stay_id, 'added' FROM (SELECT * FROM final_state EXCEPT SELECT * FROM first_state)
    UNION ALL SELECT stay_id, 'removed' FROM (SELECT * FROM first_state EXCEPT SELECT * FROM final_state)
), counts AS (
    SELECT stay_id, count(*) FILTER (tally = 'before') AS rows_before, count(*) FILTER (tally = 'after') AS rows_after,
           count(*) FILTER (tally = 'added') AS rows_added, count(*) FILTER (tally = 'removed') AS rows_removed
    FROM tallies
    GROUP BY ALL
)
SELECT stay_id,
       if(rows_before = 0, 'inserted', if(rows_added + rows_removed = 0, 'unchanged', 'updated')) AS change_kind,
       rows_before, rows_after, rows_added, rows_removed
FROM counts
WHERE rows_after > 0
