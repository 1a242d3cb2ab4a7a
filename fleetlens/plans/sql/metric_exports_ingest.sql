WITH readings AS (
    SELECT *, if(regexp_full_match(field, '-?[0-9]*\.?[0-9]+'), try_cast(field AS DOUBLE), NULL) AS as_number,
           if(strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field AND length(field) = 19
              AND field >= '0001', try_cast(field AS TIMESTAMP), NULL) AS as_time
    FROM $export_fields
), typed AS (
    SELECT *, CASE count(field) OVER own WHEN 0 THEN 'text' WHEN count(as_number) OVER own THEN 'number'
                   WHEN count(as_time) OVER own THEN 'time' ELSE 'text' END AS column_type
    FROM readings
    WINDOW own AS (PARTITION BY file_path, column_name)
)
SELECT file_path, line_no, column_name, column_type, if(column_type = 'number', as_number, NULL) AS number_value,
       if(column_type = 'time', as_time, NULL) AS time_value, if(column_type = 'text', field, NULL) AS text_value
FROM typed
