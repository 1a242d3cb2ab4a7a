WITH loads AS (
    SELECT *, sum(vcpu) OVER (PARTITION BY group_name, clock_hour) AS group_vcpu
    FROM $host_loads JOIN $host_migration_groups USING (host_name)
), hosts AS (
    SELECT group_name, host_count, db_count, host_name, max(vcpu) AS own_peak, max(group_vcpu) AS group_peak
    FROM loads
    GROUP BY ALL
)
SELECT group_name, host_count, db_count, sum(own_peak) * 1.1 AS separate_vcpu, max(group_peak) * 1.1 AS pooled_vcpu
FROM hosts
GROUP BY ALL
