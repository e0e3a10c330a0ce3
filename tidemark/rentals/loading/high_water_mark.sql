SELECT table_name, coalesce(max(changed_at), '1900-01-01') AS high_water_mark
FROM spec_tables LEFT JOIN all_rows USING (table_name)
WHERE load_strategy = 'incremental'
GROUP BY table_name
