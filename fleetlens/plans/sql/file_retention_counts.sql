WITH judged AS (
    SELECT folder, name, size_bytes, rule_id IS NULL AS stays
    FROM $named_files JOIN $file_retention_plan USING (file_path)
)
SELECT rule_id, count(name) AS files_before, count(*) FILTER (stays) AS files_after,
       coalesce(sum(size_bytes) FILTER (NOT stays), 0)::BIGINT AS bytes_due
FROM $file_rules rules LEFT JOIN judged ON rules.folder = judged.folder AND name GLOB pattern
GROUP BY ALL
