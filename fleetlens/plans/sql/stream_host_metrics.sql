SELECT * FROM $host_metric_buckets
