-- The names of each run.
SELECT DISTINCT * FROM db_instances
