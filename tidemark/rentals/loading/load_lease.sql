-- Not stated: pipeline_inserted_at, the time of the run.
SELECT * EXCLUDE (landed_at, recency), 'RENTALS' AS source_system, 'LEASE' AS source_table_name,
       if(landed_at < '2025-01-01', 'b1', 'b2') AS batch_id,
       if(batch_id = 'b1', DATE '2025-01-01', DATE '2026-01-01') AS pipeline_load_date,
       (lease_status = 'ACTIVE' AND pipeline_load_date BETWEEN lease_start_date AND lease_end_date) IS TRUE
           AS is_active_lease
FROM lease
WHERE landed_at < '2025-01-01' OR modified_timestamp > (SELECT january FROM marks WHERE table_name = 'LEASE')
