SELECT dbid, instance_number, count(*) AS reading_count,
       if(count(DISTINCT x) > 1, regr_slope(vcpu, x), NULL) AS vcpu_per_day,
       if(count(DISTINCT x) > 1, regr_intercept(vcpu, x), NULL) AS vcpu_now
FROM (SELECT *, (epoch_us(end_time) - epoch_us(TIMESTAMP '2024-01-31')) / 86400e6 AS x FROM $readings)
GROUP BY ALL
