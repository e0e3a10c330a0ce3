WITH ranked AS (
    SELECT *, bool_or(failed) OVER tries AS ever_failed,
           row_number() OVER (tries ORDER BY started_at DESC NULLS FIRST, audit_id DESC) = 1 AS is_final
    FROM loads
    WINDOW tries AS (PARTITION BY batch_id, table_name)
)
SELECT batch_id, count(*) AS loads, count(DISTINCT invocation_id) AS invocations,
       count(DISTINCT table_name) AS table_count, count(*) FILTER (is_final AND failed) AS failed_tables,
       count(*) FILTER (is_final AND ever_failed AND NOT failed) AS recovered_tables,
       CASE WHEN failed_tables > 0 THEN 'FAILED'
            WHEN recovered_tables > 0 THEN 'RECOVERED' ELSE 'SUCCESS' END AS outcome
FROM ranked
GROUP BY batch_id
