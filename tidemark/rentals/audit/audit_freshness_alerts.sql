SELECT table_name, max(completed_at) FILTER (good) AS last_success_at,
       max(completed_at) FILTER (good AND rows_loaded > 0) AS last_data_at,
       CASE WHEN last_success_at IS NULL THEN 'NEVER' WHEN last_success_at < '2025-12-30' THEN 'STALE'
            WHEN last_data_at IS NULL OR last_data_at < '2025-12-30' THEN 'NO_DATA' ELSE 'OK' END AS alert
FROM (SELECT *, pipeline_status = 'SUCCESS' AND completed_at <= '2026-01-01' AS good FROM load_audit_log)
GROUP BY table_name
