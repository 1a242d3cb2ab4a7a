-- The distinct statement statistics that have a snapshot, with the two divisors for "per execution".
SELECT *, executions_delta AS executions,
       if(executions_delta = 0, 1, executions_delta)::HUGEINT AS at_least_one,
       executions_delta::HUGEINT * 10000 + 1 AS padded_ten_thousandths
FROM (SELECT DISTINCT * FROM sql_stats) JOIN $snapshots USING (dbid, instance_number, snap_id)
