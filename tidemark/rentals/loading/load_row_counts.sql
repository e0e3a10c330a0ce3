WITH seen AS (
    SELECT modified_timestamp,
           CASE WHEN landed_at < '2024-07-01' THEN 1 WHEN landed_at < '2025-01-01' THEN 2
                WHEN landed_at < '2025-07-01' THEN 3 ELSE 4 END AS batch
    FROM lease
),
kept AS (
    SELECT batch FROM seen
    QUALIFY batch = 1 OR modified_timestamp > coalesce(
        max(modified_timestamp) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '1900-01-01')
)
SELECT 'b' || n AS batch_id, if(n = 1, 'full', 'append') AS load_mode,
       (SELECT count(*) FROM kept WHERE batch = n) AS rows_loaded,
       (SELECT count(*) FROM kept WHERE batch <= n) AS target_rows
FROM range(1, 5) batches (n)
