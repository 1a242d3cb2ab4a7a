WITH stay_rows AS (
    SELECT DISTINCT *, md5(stays::VARCHAR) AS row_id FROM stays
), override_rows AS (
    SELECT row_id, o.*
    FROM (SELECT row_id, unnest(overrides) AS o FROM stay_rows WHERE start_at IS NOT NULL)
    WHERE o IS NOT NULL
), lodging AS (
    SELECT service.*, stay.row_id, stay.site_id, if(stay.id_source = 'HM', stay.stay_id, NULL) AS known_stay_id,
           greatest(ifnull(service.start_at, '2000-01-01'), ifnull(stay.start_at, '2000-01-01'))::DATE AS start_date,
           least(ifnull(service.end_at, '2999-12-31'), ifnull(stay.end_at, '2999-12-31'))::DATE AS end_date
    FROM stay_services service LEFT JOIN stay_rows stay USING (source_stay_id)
    WHERE service_type = 'HOTE' AND stay_class IS DISTINCT FROM 0
)
SELECT DISTINCT ifnull(known_stay_id, -2) AS stay_id,
       coalesce(service_entry.entry_id, service_id, -2) AS service_id,
       coalesce(tariff_entry.entry_id, tariff_id, -2) AS tariff_id,
       start_date, end_date, ifnull(o.rate, lodging.rate) AS rate,
       coalesce(o.entered_price, lodging.entered_price, lodging.rate - discount, lodging.rate - discount_pct)
           ::DECIMAL(18, 2) AS price,
       inserted_at, updated_at, inserted_by, updated_by
FROM lodging
LEFT JOIN override_rows o
    ON o.row_id = lodging.row_id
   AND ifnull(o.start_at, '2000-01-01') = start_date AND ifnull(o.end_at, '2999-12-31') = end_date
LEFT JOIN price_catalog service_entry
    ON service_entry.entry_kind = 'service'
   AND service_entry.site_id = lodging.site_id AND service_entry.entry_code = o.service_code
LEFT JOIN price_catalog tariff_entry
    ON tariff_entry.entry_kind = 'tariff'
   AND tariff_entry.site_id = lodging.site_id AND tariff_entry.entry_code = o.tariff_code
   AND o.start_at::DATE >= tariff_entry.valid_from::DATE
   AND o.start_at::DATE < ifnull(tariff_entry.valid_to::DATE, 'infinity')
