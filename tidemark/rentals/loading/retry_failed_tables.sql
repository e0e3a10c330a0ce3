WITH first_failures AS (FROM report WHERE status = 'FAIL'),
rebuilt AS (FROM all_rows SEMI JOIN first_failures USING (table_name) WHERE recency = 1 AND record_id IS NOT NULL),
second_failures AS (FROM rules WHERE severity = 'error' AND ordinal IN (SELECT unnest(broken) FROM rebuilt)),
attempts AS (
    SELECT 1 AS attempt, table_name, count(recency) AS rows_loaded
    FROM spec_tables LEFT JOIN all_rows USING (table_name) GROUP BY table_name
    UNION ALL
    SELECT 2, table_name, count(recency)
    FROM (SELECT DISTINCT table_name FROM first_failures) LEFT JOIN rebuilt USING (table_name) GROUP BY table_name
),
messages AS (
    SELECT *,
           CASE WHEN table_name IN (SELECT table_name FROM second_failures)
                THEN (SELECT 'QC: ' || string_agg(token, ', ' ORDER BY ordinal) FROM second_failures)
                WHEN attempt = 1 AND table_name IN (SELECT table_name FROM first_failures)
                THEN (SELECT 'QC: ' || string_agg(token, ', ' ORDER BY ordinal) FROM first_failures)
           END AS error_message
    FROM attempts
)
SELECT attempt, table_name, rows_loaded, if(error_message IS NULL, 'SUCCESS', 'FAILED') AS pipeline_status,
       error_message
FROM messages
