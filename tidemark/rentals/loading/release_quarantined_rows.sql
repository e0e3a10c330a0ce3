WITH brought AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
           CASE WHEN landed_at < '2025-01-01' THEN 1 WHEN landed_at < '2025-07-01' THEN 2 ELSE 3 END AS arrived
    FROM (
        SELECT *, 'LEASE' AS kind FROM lease
        UNION ALL BY NAME
        SELECT property_id AS parent_id, landed_at, 'PROPERTY' AS kind FROM property
        UNION ALL BY NAME
        SELECT resident_id AS parent_id, landed_at, 'RESIDENT' AS kind FROM resident
    )
),
known AS (SELECT kind, parent_id, min(arrived) AS since FROM brought GROUP BY ALL),
tests AS (
    SELECT l.*, batch, concat_ws(
        ', ',
        if(lease_id IS NULL, 'LEASE:not_null:LEASE_ID', NULL),
        if(property_id IS NULL, 'LEASE:not_null:PROPERTY_ID', NULL),
        if(lease_start_date IS NULL, 'LEASE:not_null:LEASE_START_DATE', NULL),
        if(lease_end_date IS NULL, 'LEASE:not_null:LEASE_END_DATE', NULL),
        if(lease_status NOT IN ('ACTIVE', 'EXPIRED', 'TERMINATED', 'PENDING', 'RENEWED')
           AND NOT (batch = 3 AND lease_status = 'HOLDOVER'), 'LEASE:accepted_values:LEASE_STATUS', NULL),
        if(property_id IS NOT NULL AND coalesce(home.since, 4) > batch, 'LEASE:referential:PROPERTY_ID', NULL),
        if(primary_resident_id IS NOT NULL AND coalesce(person.since, 4) > batch,
           'LEASE:referential:PRIMARY_RESIDENT_ID', NULL),
        if(monthly_rent_usd NOT BETWEEN 500 AND 50000, 'LEASE:range:MONTHLY_RENT_USD', NULL)
    ) AS broken
    FROM brought l
    JOIN range(1, 4) batches (batch) ON batch >= arrived
    LEFT JOIN known home ON home.kind = 'PROPERTY' AND home.parent_id = property_id
    LEFT JOIN known person ON person.kind = 'RESIDENT' AND person.parent_id = primary_resident_id
    WHERE l.kind = 'LEASE'
)
SELECT lease_id, property_id, modified_timestamp, 'b' || arrived AS arrived_batch_id,
       'b' || min(batch) FILTER (broken = '') AS loaded_batch_id, nullif(arg_max(broken, batch), '') AS failed_rules
FROM tests
GROUP BY row_id, lease_id, property_id, modified_timestamp, arrived
