WITH valid AS MATERIALIZED $valid_intervals,
segments AS MATERIALIZED $stay_segments,
exact AS (
    SELECT * FROM valid SEMI JOIN segments USING (stay_id, start_date, end_date)
), fillers AS (
    SELECT * FROM valid ANTI JOIN exact USING (stay_id, service_id, tariff_id)
), priced AS (
    SELECT stay_id, start_date, end_date, service_id, tariff_id, rate, price, inserted_by, updated_by FROM exact
    UNION
    SELECT s.stay_id, s.start_date, s.end_date,
           max(COLUMNS(['service_id', 'tariff_id', 'rate', 'price', 'inserted_by', 'updated_by']))
    FROM segments s
    LEFT JOIN fillers f ON f.stay_id = s.stay_id AND f.start_date <= s.start_date AND f.end_date >= s.end_date
    WHERE exact_count = 0
    GROUP BY ALL
)
SELECT DISTINCT stay_id, start_date, end_date, service_id, tariff_id, rate, nullif(price, 0) AS price,
       (start_date = max(start_date) OVER (PARTITION BY stay_id))::INTEGER AS is_current,
       TIMESTAMP '2024-01-31' AS inserted_at, TIMESTAMP '2024-01-31' AS updated_at, inserted_by, updated_by
FROM priced
