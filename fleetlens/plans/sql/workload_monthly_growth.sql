WITH monthly AS (
    SELECT dbid, instance_number, stat_group, stat_name, date_trunc('month', day)::DATE AS month, count(*) AS days,
           sum(amount)::DOUBLE / (sum(covered_micros) / 1000000) AS rate, max(peak_rate) AS peak_rate,
           first(day ORDER BY amount DESC, day) AS busiest_day
    FROM $workload_daily_rollup
    GROUP BY ALL
)
SELECT later.*, later.rate / nullif(earlier.rate, 0) AS growth
FROM monthly later
LEFT JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly) earlier
    USING (dbid, instance_number, stat_group, stat_name, month)
