SELECT audit_id, started_at, started_at::DATE AS load_date, date_trunc('hour', started_at) AS load_hour
FROM load_audit_log
