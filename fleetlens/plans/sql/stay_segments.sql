WITH valid AS MATERIALIZED $valid_intervals,
segments AS (
    SELECT stay_id, cut AS start_date, lead(cut) OVER (PARTITION BY stay_id ORDER BY cut) AS end_date
    FROM (SELECT DISTINCT stay_id, unnest([start_date, end_date]) AS cut FROM valid)
    QUALIFY end_date IS NOT NULL
)
SELECT s.*, count(*) FILTER (v.start_date = s.start_date AND v.end_date = s.end_date) AS exact_count,
       count(v.stay_id) AS covering_count
FROM segments s LEFT JOIN valid v ON v.stay_id = s.stay_id AND v.start_date <= s.start_date AND v.end_date >= s.end_date
GROUP BY ALL
