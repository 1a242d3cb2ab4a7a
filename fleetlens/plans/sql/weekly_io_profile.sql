SELECT dayname(begin_time) AS day_name, hour(begin_time)::INTEGER AS hour_of_day,
       round(fsum(rate)) AS bytes_sec, count(DISTINCT begin_time::DATE) AS day_count
FROM $healthy_rates
WHERE stat_name IN ('physical read total bytes', 'physical write total bytes')
GROUP BY ALL
