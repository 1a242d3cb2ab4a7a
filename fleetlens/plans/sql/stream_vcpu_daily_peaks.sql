SELECT dbid, instance_number, begin_time::DATE AS usage_day,
       count(*) AS reading_count, avg(vcpu) AS mean_vcpu, max(vcpu) AS peak_vcpu
FROM $readings
GROUP BY ALL
