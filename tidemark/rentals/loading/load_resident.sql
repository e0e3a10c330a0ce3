-- Not stated: pipeline_inserted_at, the time of the run.
SELECT * EXCLUDE (landed_at, recency), 'RENTALS' AS source_system, 'RESIDENT' AS source_table_name,
       'b2' AS batch_id, DATE '2026-01-01' AS pipeline_load_date
FROM resident
