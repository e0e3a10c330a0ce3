WITH delivered AS (
    SELECT *, CASE WHEN landed_at < '2025-01-01' THEN 'b1' WHEN landed_at < '2025-07-01' THEN 'b2' ELSE 'b3' END
                  AS batch_id
    FROM work_order
    WHERE work_order_id IS NOT NULL
)
SELECT * EXCLUDE (landed_at, recency), min(batch_id) OVER (PARTITION BY work_order_id) AS first_batch_id
FROM delivered
QUALIFY recency = 1
