WITH erased AS (
    SELECT resident_id AS erased_id
    FROM resident
    WHERE landed_at < '2025-01-01' AND resident_id IS NOT NULL
    GROUP BY resident_id
    HAVING count(*) = count(*) FILTER (lease_end_date < '2025-01-01')
)
SELECT 'RESIDENT' AS table_name, resident_id, NULL::VARCHAR AS lease_id, property_id, lease_end_date, 'b2' AS batch_id
FROM resident ANTI JOIN erased ON resident_id = erased_id
UNION ALL
SELECT 'LEASE', if(erased_id IS NULL, primary_resident_id, NULL), lease_id, property_id, lease_end_date,
       if(landed_at < '2025-01-01', 'b1', 'b2')
FROM lease LEFT JOIN erased ON primary_resident_id = erased_id
WHERE landed_at < '2025-01-01' OR modified_timestamp > (SELECT january FROM marks WHERE table_name = 'LEASE')
