SELECT *, CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM (
    SELECT 1, 'WORK_ORDER', 'range', 'DAYS_TO_COMPLETE [0,None]', 'error', count(*)
    FROM work_order WHERE days_to_complete < 0
    UNION ALL
    SELECT 2, 'WORK_ORDER', 'range', 'COST_VARIANCE_USD [None,5000]', 'warn', count(*)
    FROM work_order WHERE cost_variance_usd > 5000
    UNION ALL
    SELECT 3, 'LEASE', 'accepted_values', 'LEASE_TERM_MONTHS', 'warn', count(*)
    FROM lease WHERE lease_term_months NOT IN (1, 6, 12, 18, 24)
) counts (ordinal, table_name, check_type, detail, severity, fail_count)
