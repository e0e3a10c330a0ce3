-- Not stated: the ids, times and user of the run.
SELECT 'b1' AS batch_id, table_name, load_strategy,
       (SELECT count(*) FROM all_rows r WHERE r.table_name = t.table_name) AS rows_loaded,
       if(table_name IN (SELECT table_name FROM report WHERE status = 'FAIL'), 'FAILED', 'SUCCESS') AS pipeline_status,
       if(table_name IN (SELECT table_name FROM report WHERE status = 'FAIL'),
          (SELECT 'QC: ' || string_agg(token, ', ' ORDER BY ordinal) FROM report WHERE status = 'FAIL'),
          NULL) AS error_message
FROM spec_tables t
