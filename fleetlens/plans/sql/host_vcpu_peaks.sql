SELECT host_name, clock_hour::DATE AS usage_day, clock_hour AS peak_hour, vcpu AS peak_vcpu, instance_count
FROM $host_loads
QUALIFY row_number() OVER (PARTITION BY host_name, usage_day ORDER BY round(vcpu, 12) DESC, clock_hour) = 1
