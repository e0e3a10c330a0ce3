SELECT lease_id, modified_timestamp, lease_start_date, lease_end_date,
       (DATE '2025-12-31' BETWEEN lease_start_date AND lease_end_date) IS TRUE AS is_active_lease
FROM lease
WHERE lease_status = 'ACTIVE'
  AND is_active_lease <> ((DATE '2025-01-01' BETWEEN lease_start_date AND lease_end_date) IS TRUE)
