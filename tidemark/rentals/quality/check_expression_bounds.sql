SELECT *, CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM (
    SELECT 1, 'WORK_ORDER', 'range', 'COMPLETED_DATE [CREATED_DATE,CURRENT_DATE()]', 'error', count(*)
    FROM work_order WHERE completed_date < created_date OR completed_date > '2025-12-31'
    UNION ALL
    SELECT 2, 'WORK_ORDER', 'range', 'ACTUAL_COST_USD [None,3*ESTIMATED_COST_USD]', 'warn', count(*)
    FROM work_order WHERE actual_cost_usd > 3 * estimated_cost_usd
    UNION ALL
    SELECT 3, 'LEASE', 'range', 'LEASE_END_DATE [LEASE_START_DATE,None]', 'error', count(*)
    FROM lease WHERE lease_end_date < lease_start_date
    UNION ALL
    SELECT 4, 'LEASE', 'range', 'MODIFIED_TIMESTAMP [None,CURRENT_DATE()]', 'error', count(*)
    FROM lease WHERE modified_timestamp > '2025-12-31 00:00:00'
    UNION ALL
    SELECT 5, 'LEASE', 'range', 'SECURITY_DEPOSIT_USD [0,2*MONTHLY_RENT_USD]', 'warn', count(*)
    FROM lease WHERE security_deposit_usd < 0 OR security_deposit_usd > 2 * monthly_rent_usd
    UNION ALL
    SELECT 6, 'LEASE', 'regex', 'PROPERTY_ID', 'warn', count(*)
    FROM lease WHERE NOT regexp_full_match(property_id, '[[:upper:]]{2}-[[:digit:]]+')
) counts (ordinal, table_name, check_type, detail, severity, fail_count)
