WITH verdict AS (
    SELECT 'QC: ' || string_agg(token, ', ' ORDER BY ordinal) AS message
    FROM report
    WHERE status = 'FAIL' AND table_name = 'INSPECTION'
),
judged AS (
    SELECT *, batch_id = 'manual' AND table_name = 'INSPECTION' AND message IS NOT NULL AS marked
    FROM load_audit_log, verdict
)
SELECT audit_id, batch_id, table_name, if(marked, 'FAILED', pipeline_status) AS pipeline_status,
       if(marked, message, error_message) AS error_message
FROM judged
