SELECT ordinal, table_name, 'unique' AS check_type, detail, severity, fail_count,
       CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM (
    SELECT 1, 'RESIDENT', 'FIRST_NAME, LAST_NAME, EMAIL_ADDRESS', 'warn', count(*)
    FROM (SELECT 1 FROM resident GROUP BY first_name, last_name, email_address HAVING count(*) > 1)
    UNION ALL
    SELECT 2, 'WORK_ORDER', 'WORK_ORDER_ID, LAST_UPDATED_AT', 'error', count(*)
    FROM (SELECT 1 FROM work_order GROUP BY work_order_id, last_updated_at HAVING count(*) > 1)
    UNION ALL
    SELECT 3, 'LEASE', 'PROPERTY_ID, LEASE_START_DATE, LEASE_STATUS', 'warn', count(*)
    FROM (SELECT 1 FROM lease GROUP BY property_id, lease_start_date, lease_status HAVING count(*) > 1)
) counts (ordinal, table_name, detail, severity, fail_count)
