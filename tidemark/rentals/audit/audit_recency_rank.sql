SELECT audit_id, table_name, started_at, recency_rank FROM loads
