WITH kept AS (
    SELECT r.*,
           CASE WHEN landed_at < '2025-01-01' THEN 1
                WHEN landed_at < '2025-07-01' AND (table_name = 'RESIDENT' OR changed_at > january) THEN 3
                WHEN table_name = 'RESIDENT' OR changed_at > july THEN 4 END AS since
    FROM all_rows r JOIN marks USING (table_name)
),
targets AS (FROM range(1, 5) batches (batch) JOIN kept ON since <= batch),
failures AS (
    SELECT batch, unnest(broken) AS ordinal FROM targets
    UNION
    SELECT batch, ordinal FROM targets JOIN rules USING (table_name)
    WHERE check_type = 'unique' GROUP BY batch, ordinal, record_id HAVING count(*) > 1
),
verdicts AS (
    SELECT batch, list(table_name) AS failed_tables, 'QC: ' || string_agg(token, ', ' ORDER BY ordinal) AS message
    FROM failures JOIN rules USING (ordinal)
    WHERE severity = 'error'
    GROUP BY batch
),
counts AS (
    SELECT batch, table_name, count(since) FILTER (since = batch OR table_name = 'RESIDENT') AS rows_loaded,
           count(since) AS target_rows
    FROM (FROM range(1, 5) batches (batch), spec_tables) LEFT JOIN targets USING (batch, table_name)
    GROUP BY ALL
)
SELECT 'b' || batch AS batch_id, table_name, rows_loaded, target_rows,
       if(list_contains(failed_tables, table_name), message, NULL) AS error_message,
       CASE WHEN error_message IS NOT NULL THEN 'FAILED' WHEN rows_loaded > 0 THEN 'HEALTHY' ELSE 'EMPTY_LOAD' END
           AS health_status,
       5 - batch AS recency_rank
FROM counts LEFT JOIN verdicts USING (batch)
