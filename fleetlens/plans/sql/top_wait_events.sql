WITH daily AS (
    SELECT dbid, begin_time::DATE AS wait_day, stat_name AS event_name,
           sum(rise)::BIGINT AS waits, sum(waited_rise)::BIGINT AS waited_micro
    FROM $rises
    WHERE stat_group = 'event' AND rise >= 0 AND waited_rise >= 0
    GROUP BY ALL
)
SELECT dbid, wait_day,
       row_number() OVER (PARTITION BY dbid, wait_day ORDER BY waited_micro DESC, event_name)::INTEGER AS rank_no,
       event_name, waits, waited_micro, waited_micro / 1000 / nullif(waits, 0) AS avg_wait_ms
FROM daily
QUALIFY rank_no <= 5
