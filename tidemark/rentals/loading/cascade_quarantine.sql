WITH RECURSIVE latest_links AS (FROM links WHERE recency = 1 AND record_id IS NOT NULL),
rejected (table_name, record_id, cause) AS (
    (
        SELECT table_name, record_id, 1 FROM all_rows
        WHERE recency = 1 AND record_id IS NOT NULL AND table_name <> 'WORK_ORDER' AND list_count(broken) > 0
        UNION
        SELECT table_name, record_id, 2 FROM latest_links ANTI JOIN parents USING (parent_table, parent_id)
    )
    UNION
    SELECT child.table_name, child.record_id, 3
    FROM latest_links child JOIN rejected ON parent_table = rejected.table_name AND parent_id = rejected.record_id
)
SELECT table_name, record_id, ['own', 'orphan', 'parent'][min(cause)] AS reason
FROM rejected
GROUP BY table_name, record_id
