WITH kept AS (
    SELECT *, if(landed_at < '2025-01-01', 'b1', 'b2') AS batch_id
    FROM lease
    WHERE landed_at < '2025-01-01'
       OR (landed_at < '2025-07-01' AND modified_timestamp > (SELECT january FROM marks WHERE table_name = 'LEASE'))
)
SELECT batch_id, pipeline_status, count(recency) AS stored_rows, sum(monthly_rent_usd)::DECIMAL(20, 2) AS rent_total,
       sum(security_deposit_usd)::DECIMAL(20, 2) AS deposit_total
FROM (VALUES ('b1', 'SUCCESS'), ('b2', 'SUCCESS'), ('b3', 'FAILED')) batches (batch_id, pipeline_status)
LEFT JOIN kept USING (batch_id)
GROUP BY ALL
