SELECT audit_id, pipeline_status, rows_loaded, health_status FROM loads
