WITH aged AS (
    SELECT *, floor((epoch_us(TIMESTAMP '2024-01-31') - epoch_us(mtime)) / 86400e6)::INTEGER AS age_days
    FROM $named_files
)
SELECT file_path, age_days, min(rule_id) AS rule_id,
       CASE WHEN min(rule_id) < 12 THEN 'delete' WHEN min(rule_id) = 12 THEN 'compress' ELSE 'keep' END
           AS planned_action
FROM aged LEFT JOIN $file_rules rules ON rules.folder = aged.folder AND name GLOB pattern AND age_days > rules.days
GROUP BY ALL
