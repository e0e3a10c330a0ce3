WITH judged AS (
    SELECT audit_id, table_name, started_at, rows_loaded, median(rows_loaded::DOUBLE) OVER recent AS baseline_rows
    FROM load_audit_log
    WHERE pipeline_status = 'SUCCESS' AND started_at IS NOT NULL AND rows_loaded IS NOT NULL
    WINDOW recent AS (PARTITION BY table_name ORDER BY started_at, audit_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 14
)
SELECT *, CASE WHEN rows_loaded > 5 * baseline_rows THEN 'SPIKE' WHEN rows_loaded < baseline_rows / 5 THEN 'DROP' END
              AS anomaly
FROM judged
WHERE anomaly IS NOT NULL
