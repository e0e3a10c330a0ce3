SELECT name AS source_column,
       count(*) FILTER (verdict = 'null') AS null_count,
       count(*) FILTER (verdict = 'too_long') AS too_long_count,
       count(*) FILTER (verdict = 'malformed') AS malformed_count,
       count(*) FILTER (verdict = 'overflow') AS overflow_count,
       count(*) FILTER (verdict = 'fit') AS fit_count
FROM unnest(['prop_id', 'mkt_cd', 'sqft', 'bed_cnt', 'bath_cnt', 'list_price', 'prop_status', 'created_dt',
             'updated_dt']) mapped (name)
LEFT JOIN import_values USING (name)
GROUP BY name
