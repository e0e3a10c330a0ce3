-- Not stated: pipeline_inserted_at, whose reading depends on the client's time zone.
SELECT * EXCLUDE (landed_at, recency), 'RENTALS' AS source_system, 'PROPERTY' AS source_table_name,
       'b1' AS batch_id, DATE '2026-01-01' AS pipeline_load_date
FROM property
