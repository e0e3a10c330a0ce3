SELECT * EXCLUDE (landed_at, recency), if(landed_at < '2025-01-01', 'b1', 'b2') AS batch_id
FROM inspection
WHERE landed_at < '2025-01-01'
   OR inspection_timestamp > (SELECT january - INTERVAL 30 DAY FROM marks WHERE table_name = 'INSPECTION')
