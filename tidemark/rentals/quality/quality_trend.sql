WITH landed AS (FROM month_starts JOIN all_rows ON landed_at < as_of),
failures AS (
    SELECT as_of, unnest(broken) AS ordinal FROM landed
    UNION ALL
    SELECT as_of, ordinal FROM landed JOIN rules USING (table_name)
    WHERE check_type = 'unique' GROUP BY as_of, ordinal, record_id HAVING count(*) > 1
    UNION ALL
    SELECT as_of, ordinal
    FROM month_starts JOIN links ON landed_at < as_of LEFT JOIN parents USING (parent_table, parent_id)
    WHERE (parent_landed_at < as_of) IS NOT TRUE
)
SELECT as_of, ordinal, table_name, check_type, detail, severity, coalesce(failed, 0) AS fail_count,
       CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status,
       coalesce(seen, 0) AS row_count
FROM (FROM month_starts, rules)
LEFT JOIN (SELECT as_of, ordinal, count(*) AS failed FROM failures GROUP BY ALL) USING (as_of, ordinal)
LEFT JOIN (SELECT as_of, table_name, count(*) AS seen FROM landed GROUP BY ALL) USING (as_of, table_name)
