WITH proper AS (FROM current_lease WHERE lease_start_date <= lease_end_date)
SELECT a.lease_id, a.property_id, a.lease_start_date, a.lease_end_date, count(*) AS overlap_count
FROM proper a
JOIN proper b
    ON a.property_id = b.property_id AND a.lease_id <> b.lease_id
   AND a.lease_start_date <= b.lease_end_date AND b.lease_start_date <= a.lease_end_date
GROUP BY ALL
