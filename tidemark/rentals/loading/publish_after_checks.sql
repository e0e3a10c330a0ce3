WITH RECURSIVE staged AS (
    SELECT *, CASE WHEN landed_at < '2024-07-01' THEN 1 WHEN landed_at < '2025-01-01' THEN 2
                   WHEN landed_at < '2025-07-01' THEN 3 ELSE 4 END AS part
    FROM inspection
),
steps (delivery, accepted, failures) AS (
    SELECT 0, []::INT[], NULL::VARCHAR
    UNION ALL
    SELECT delivery + 1, if(found = '', list_append(accepted, delivery + 1), accepted), nullif(found, '')
    FROM steps, LATERAL (
        SELECT concat_ws(', ',
            if(count(*) > count(inspection_id), 'INSPECTION:not_null:INSPECTION_ID', NULL),
            if(count(*) > count(property_id), 'INSPECTION:not_null:PROPERTY_ID', NULL),
            if(count(*) > count(inspection_date), 'INSPECTION:not_null:INSPECTION_DATE', NULL),
            if(count(*) > count(DISTINCT [inspection_id]), 'INSPECTION:unique:INSPECTION_ID', NULL)) AS found
        FROM staged WHERE list_contains(list_append(accepted, delivery + 1), part)
    )
    WHERE delivery < 4
)
SELECT delivery, (SELECT count(*) FROM staged WHERE part = delivery) AS staged_rows, failures,
       failures IS NULL AS published,
       (SELECT count(*) FROM staged WHERE list_contains(accepted, part)) AS published_rows
FROM steps
WHERE delivery > 0
