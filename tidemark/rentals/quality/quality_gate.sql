WITH verdict AS (
    SELECT list(table_name) AS failed_tables, 'QC: ' || string_agg(token, ', ' ORDER BY ordinal) AS message
    FROM report
    WHERE status = 'FAIL' AND table_name IN ('PROPERTY', 'RESIDENT', 'LEASE')
),
judged AS (
    SELECT *, batch_id = 'manual' AND list_contains(failed_tables, table_name) AS marked FROM load_audit_log, verdict
)
SELECT * EXCLUDE (marked, failed_tables, message) REPLACE (
    if(marked, 'FAILED', pipeline_status) AS pipeline_status, if(marked, message, error_message) AS error_message
)
FROM judged
