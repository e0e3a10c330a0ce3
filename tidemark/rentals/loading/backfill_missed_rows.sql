SELECT * EXCLUDE (landed_at, recency), 'backfill' AS batch_id
FROM inspection
WHERE (landed_at < '2025-07-01' OR inspection_timestamp > (
    SELECT coalesce(max(insp_ts), '1900-01-01') FROM raw_inspection WHERE landed_at < '2025-07-01'
)) IS NOT TRUE
