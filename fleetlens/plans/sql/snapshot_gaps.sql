SELECT dbid, instance_number, snap_id, lag(snap_id) OVER history AS prev_snap_id,
       startup_time <> lag(startup_time) OVER history AS restarted, snap_id - prev_snap_id - 1 AS missing_ids,
       (epoch_us(begin_time) - epoch_us(lag(end_time) OVER history)) / 1e6 AS uncovered_secs
FROM $snapshots
WINDOW history AS (PARTITION BY dbid, instance_number ORDER BY snap_id)
QUALIFY restarted OR missing_ids > 0
