-- The load of each host in each clock hour.
SELECT host_name, clock_hour, sum(vcpu) AS vcpu, count(*) AS instance_count
FROM (
    SELECT host_name, date_trunc('hour', begin_time) AS clock_hour, dbid, instance_number, avg(vcpu) AS vcpu
    FROM $readings JOIN $runs USING (dbid, instance_number, startup_time)
    WHERE host_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
