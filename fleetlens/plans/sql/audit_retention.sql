SELECT * FROM audit_records
WHERE (legacy_time < TIMESTAMP '2024-01-01' OR event_time < TIMESTAMP '2024-01-01') IS NOT TRUE
