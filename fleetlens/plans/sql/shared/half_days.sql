-- The two periods that are compared by default.
SELECT *, start + INTERVAL 12 HOUR AS stop
FROM (VALUES ('before', TIMESTAMP '2024-01-30'), ('after', TIMESTAMP '2024-01-30 12:00:00')) halves(side, start)
