WITH newest AS (
    FROM current_lease
    QUALIFY row_number() OVER (PARTITION BY primary_resident_id ORDER BY lease_start_date DESC, lease_id DESC) = 1
)
SELECT resident_id, lease_id,
       concat_ws(',',
           if(r.property_id IS DISTINCT FROM l.property_id, 'property_id', NULL),
           if(r.lease_start_date IS DISTINCT FROM l.lease_start_date, 'lease_start_date', NULL),
           if(r.lease_end_date IS DISTINCT FROM l.lease_end_date, 'lease_end_date', NULL),
           if(r.monthly_rent_usd IS DISTINCT FROM l.monthly_rent_usd, 'monthly_rent_usd', NULL)) AS mismatched_columns,
       (r.monthly_rent_usd - l.monthly_rent_usd)::DECIMAL(11, 2) AS rent_gap_usd
FROM current_resident r JOIN newest l ON resident_id = primary_resident_id
WHERE mismatched_columns <> ''
