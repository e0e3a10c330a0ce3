SELECT * EXCLUDE (landed_at, recency),
       (lease_status = 'ACTIVE' AND DATE '2025-01-01' BETWEEN lease_start_date AND lease_end_date) IS TRUE
           AS is_active_lease
FROM lease
