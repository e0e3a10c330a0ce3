SELECT ordinal, table_name, 'regex' AS check_type, detail, severity, fail_count,
       CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM (
    SELECT 1, 'PROPERTY', 'PROPERTY_ID', 'error', count(*)
    FROM property WHERE NOT regexp_full_match(property_id, 'PR-[0-9]{9}')
    UNION ALL
    SELECT 2, 'RESIDENT', 'EMAIL_ADDRESS', 'error', count(*)
    FROM resident WHERE NOT regexp_full_match(email_address, '[0-9a-f]{64}')
    UNION ALL
    SELECT 3, 'WORK_ORDER', 'PROPERTY_ID', 'error', count(*)
    FROM work_order WHERE NOT regexp_full_match(property_id, 'PR-[0-9]{9}')
    UNION ALL
    SELECT 4, 'WORK_ORDER', 'PRIORITY_CODE', 'warn', count(*)
    FROM work_order WHERE NOT regexp_full_match(priority_code, 'P[1-4]|URGENT')
    UNION ALL
    SELECT 5, 'WORK_ORDER', 'VENDOR_ID', 'warn', count(*)
    FROM work_order WHERE NOT regexp_full_match(vendor_id, 'VN-[0-9]{9}')
) counts (ordinal, table_name, detail, severity, fail_count)
