WITH codes (table_name, column_name, code, accepted) AS (
    SELECT 'WORK_ORDER', 'WORK_ORDER_STATUS', work_order_status,
           ['OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED', 'ON_HOLD']
    FROM work_order
    UNION ALL
    SELECT 'WORK_ORDER', 'PRIORITY_CODE', priority_code, ['P1', 'P2', 'P3', 'P4'] FROM work_order
    UNION ALL
    SELECT 'LEASE', 'LEASE_STATUS', lease_status, ['ACTIVE', 'EXPIRED', 'TERMINATED', 'PENDING', 'RENEWED'] FROM lease
    UNION ALL
    SELECT 'INSPECTION', 'PASS_FAIL_INDICATOR', pass_fail_indicator, ['PASS', 'FAIL', 'N/A'] FROM inspection
)
SELECT table_name, column_name, code AS unaccepted_value, count(*) AS row_count,
       list_intersect(accepted, [upper(trim(code, E' \t\r\n'))])[1] AS repaired_value
FROM codes
WHERE NOT list_contains(accepted, code)
GROUP BY table_name, column_name, code, accepted
