SELECT times[2] AS sample_time,
       sum(numbers[4]) FILTER (texts[1] = 'MART1') AS mart1,
       sum(numbers[4]) FILTER (texts[1] = 'MART2') AS mart2,
       sum(numbers[4]) FILTER (texts[1] = 'STAGE') AS stage,
       sum(numbers[4]) FILTER (texts[1] NOT IN ('MART1', 'MART2', 'STAGE')) AS other_instances
FROM $comma_records
WHERE starts_with(name, 'rw_stats_') AND len(texts) = 4 AND times[2] IS NOT NULL AND numbers[3] IS NOT NULL
GROUP BY ALL
