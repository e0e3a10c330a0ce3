SELECT batch_id, table_name, load_strategy, rows_loaded, pipeline_status, error_message FROM load_audit_log
UNION ALL SELECT 'b1', 'PROPERTY', 'incremental', count(*), 'SUCCESS', NULL FROM raw_property
UNION ALL SELECT 'b1', 'RESIDENT', 'full_refresh', count(*), 'SUCCESS', NULL FROM raw_resident
