WITH versions AS (
    SELECT 'PROPERTY' AS table_name, property_id AS record_id
    FROM (SELECT DISTINCT * EXCLUDE (landed_at, recency) FROM property)
    UNION ALL SELECT 'RESIDENT', resident_id FROM (SELECT DISTINCT * EXCLUDE (landed_at, recency) FROM resident)
    UNION ALL SELECT 'WORK_ORDER', work_order_id FROM (SELECT DISTINCT * EXCLUDE (landed_at, recency) FROM work_order)
    UNION ALL SELECT 'LEASE', lease_id FROM (SELECT DISTINCT * EXCLUDE (landed_at, recency) FROM lease)
    UNION ALL
    SELECT 'INSPECTION', inspection_id
    FROM (SELECT DISTINCT * EXCLUDE (landed_at, recency, inspection_grade) FROM inspection)
)
SELECT r.table_name, r.record_id, count(*) AS row_count, version_count,
       min(changed_at) AS first_change, max(changed_at) AS last_change
FROM all_rows r
JOIN (SELECT *, count(*) AS version_count FROM versions GROUP BY ALL) v
    ON r.table_name = v.table_name AND r.record_id IS NOT DISTINCT FROM v.record_id
GROUP BY ALL
HAVING count(*) > 1
