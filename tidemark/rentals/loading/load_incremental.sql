-- A row is stored by the first batch that sees it, if it is newer than everything that earlier batches saw.
WITH seen AS (
    SELECT property_id, updated_at,
           CASE WHEN landed_at < '2024-07-01' THEN 1 WHEN landed_at < '2025-01-01' THEN 2
                WHEN landed_at < '2025-07-01' THEN 3 ELSE 4 END AS batch
    FROM property
)
SELECT property_id, updated_at, 'b' || batch AS batch_id
FROM seen
QUALIFY batch = 1 OR updated_at > coalesce(
    max(updated_at) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '1900-01-01')
