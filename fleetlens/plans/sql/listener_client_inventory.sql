WITH fields AS (
    SELECT host_name, unnest(regexp_extract(
        line,
        '^(\d\d-[A-Z]{3}-\d{4} \d\d:\d\d:\d\d) \* \(SERVICE=([^()]+)\) \* \(ADDRESS=([^()]+)\) \* establish \* (\d{1,9})$',
        ['stamp', 'service_name', 'client_address', 'code']))
    FROM $daily_logs JOIN $file_lines USING (file_path)
), connections AS (
    SELECT *, try_strptime(stamp, '%d-%b-%Y %H:%M:%S') AS seen FROM fields
)
SELECT host_name, service_name, client_address, count(*) AS connection_count,
       count(*) FILTER (try_cast(code AS INTEGER) <> 0) AS refused_count, count(DISTINCT seen::DATE) AS active_days,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM connections
WHERE year(seen) > 0
GROUP BY ALL
