SELECT row_number() OVER (ORDER BY vcpu DESC, dbid, instance_number, snap_id)::INTEGER AS rank_no,
       dbid, instance_number, snap_id, host_name, instance_name, end_time, vcpu
FROM $readings LEFT JOIN $runs USING (dbid, instance_number, startup_time)
QUALIFY rank_no <= 20
