-- Not stated: error_message, which is free text.
WITH first_refresh AS (SELECT count(*) AS n, 'b1' AS stamp, sum(list_price_usd) AS total FROM property),
second_refresh AS (
    SELECT count(*) FILTER (verdict NOT IN ('fit', 'null')) = 0 AS fits, count(DISTINCT row_id) AS n,
           sum(round(number, 2)) FILTER (name = 'list_price' AND verdict = 'fit') AS total
    FROM import_values
)
SELECT 'b1' AS batch_id, 'SUCCESS' AS pipeline_status, n AS rows_loaded, n AS target_rows,
       if(n > 0, stamp, NULL) AS target_batch_id, total::DECIMAL(22, 2) AS list_price_total
FROM first_refresh
UNION ALL
SELECT 'b2', if(fits, 'SUCCESS', 'FAILED'), if(fits, b.n, 0), if(fits, b.n, a.n) AS kept,
       if(kept > 0, if(fits, 'b2', stamp), NULL), if(fits, b.total, a.total)::DECIMAL(22, 2)
FROM first_refresh a, second_refresh b
