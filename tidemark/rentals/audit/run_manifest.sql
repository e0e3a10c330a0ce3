SELECT batch_id, 'DEV' AS env_prefix, max(completed_at) AS loader_completed_at, invocation_id
FROM load_audit_log
GROUP BY batch_id, invocation_id
