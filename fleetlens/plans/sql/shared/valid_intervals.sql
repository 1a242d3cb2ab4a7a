-- The resolved services that take part in the history.
SELECT * FROM $stay_intervals_resolved WHERE start_date <> end_date AND service_id <> -2 AND tariff_id <> -2
