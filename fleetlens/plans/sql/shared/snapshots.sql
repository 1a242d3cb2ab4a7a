-- The distinct snapshots with their length.
SELECT DISTINCT *, begin_interval_time AS begin_time, end_interval_time AS end_time,
       epoch_us(end_interval_time) - epoch_us(begin_interval_time) AS micros
FROM db_snapshots
