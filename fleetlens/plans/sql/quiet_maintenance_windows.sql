WITH usual AS (
    SELECT dbid, instance_number, hour(begin_time) AS hour_of_day, avg(vcpu)::DECIMAL(38, 18) AS vcpu
    FROM $readings
    GROUP BY ALL
), stretches AS (
    SELECT dbid, opening::INTEGER AS start_hour, ((opening + 4) % 24)::INTEGER AS end_hour, sum(vcpu) / 4 AS mean_vcpu
    FROM usual JOIN range(24) starts(opening) ON (hour_of_day - opening + 24) % 24 < 4
    GROUP BY ALL
    HAVING count(DISTINCT hour_of_day) = 4
)
SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY dbid ORDER BY round(mean_vcpu, 12), start_hour) = 1
