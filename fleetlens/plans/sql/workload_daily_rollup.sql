WITH amounts AS (
    SELECT *, if(stat_group = 'event', waited_rise, rise) AS gain
    FROM $rises
    WHERE error_count < 1 AND earlier_error_count < 1 AND stat_group IN ('time_model', 'sysstat', 'event')
)
SELECT dbid, instance_number, stat_group, stat_name, begin_time::DATE AS day, count(*) AS snapshots,
       sum(gain)::DECIMAL(29, 0) AS amount, sum(micros)::BIGINT AS covered_micros,
       max(gain::DOUBLE / (micros / 1000000)) AS peak_rate
FROM amounts
WHERE gain >= 0 AND micros > 0
GROUP BY ALL
