WITH leases_then AS (
    FROM month_starts JOIN lease ON modified_timestamp < as_of
    WHERE lease_id IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY as_of, lease_id)
),
homes_then AS (
    FROM month_starts JOIN property ON updated_at < as_of
    QUALIFY recency = min(recency) OVER (PARTITION BY as_of, property_id)
)
SELECT as_of, market_code, count(*) AS active_leases, count(DISTINCT property_id) AS leased_properties,
       sum(monthly_rent_usd)::DECIMAL(20, 2) AS rent_total
FROM leases_then LEFT JOIN homes_then USING (as_of, property_id)
WHERE lease_status = 'ACTIVE' AND as_of BETWEEN lease_start_date AND lease_end_date
GROUP BY ALL
