SELECT host_name, time_bucket(INTERVAL 5 MINUTE, sample_time) AS bucket_start, count(*) AS sample_count,
       avg(COLUMNS(* EXCLUDE (host_name, sample_time, sample_day)))
FROM $host_metrics_ingest
GROUP BY ALL
