WITH RECURSIVE proper AS (FROM current_lease WHERE lease_start_date <= lease_end_date),
linked AS (
    SELECT *, (
        SELECT min(p.lease_id) FROM proper p
        WHERE p.property_id = l.property_id AND p.primary_resident_id = l.primary_resident_id
          AND p.lease_end_date = l.lease_start_date - 1
    ) AS predecessor
    FROM proper l
),
chains AS (
    SELECT lease_id, lease_id AS root_lease_id, 0 AS renewal_number, lease_start_date AS tenancy_start,
           monthly_rent_usd AS first_rent, monthly_rent_usd AS rent
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT linked.lease_id, root_lease_id, renewal_number + 1, tenancy_start, first_rent, monthly_rent_usd
    FROM chains JOIN linked ON predecessor = chains.lease_id
)
SELECT * EXCLUDE (first_rent, rent), (rent - first_rent)::DECIMAL(11, 2) AS rent_change_usd FROM chains
