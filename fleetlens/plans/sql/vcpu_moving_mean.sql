SELECT dbid, instance_number, snap_id, end_time, vcpu,
       count(*) OVER day AS neighbour_count, avg(vcpu) OVER day AS mean_vcpu
FROM $readings
WINDOW day AS (
    PARTITION BY dbid, instance_number ORDER BY end_time
    RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING
)
