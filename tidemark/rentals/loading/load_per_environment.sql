SELECT env_prefix, table_name, env_prefix || '_RZ' AS raw_zone, env_prefix || '_RCZ' AS cleaned_zone,
       env_prefix || '_AUDIT' AS audit_zone, 'manual' AS batch_id,
       (SELECT count(*) FROM all_rows r WHERE r.table_name = t.table_name AND (cutoff IS NULL OR landed_at < cutoff))
           AS target_rows,
       1::BIGINT AS audit_rows
FROM (VALUES ('DEV', DATE '2024-07-01'), ('QA', DATE '2025-07-01'), ('PROD', NULL)) environments (env_prefix, cutoff),
     (VALUES ('RESIDENT'), ('INSPECTION')) t (table_name)
