WITH RECURSIVE placements AS (
    SELECT DISTINCT dbid, host_name FROM db_instances WHERE host_name IS NOT NULL
), reachable(host_name, other) AS (
    SELECT host_name, host_name FROM placements
    UNION
    SELECT reachable.host_name, neighbour.host_name
    FROM reachable
    JOIN placements via ON via.host_name = reachable.other
    JOIN placements neighbour ON neighbour.dbid = via.dbid
), members AS (
    SELECT host_name, min(other) AS group_name FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT host_name) AS host_count, count(DISTINCT dbid) AS db_count
    FROM members JOIN placements USING (host_name)
    GROUP BY ALL
)
SELECT host_name, group_name, host_count, db_count FROM members JOIN sizes USING (group_name)
