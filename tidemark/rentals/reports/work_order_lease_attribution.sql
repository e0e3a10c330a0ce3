SELECT work_order_id, w.property_id, created_date, count(lease_id) AS covering_leases,
       first(lease_id ORDER BY lease_start_date DESC, lease_id DESC) AS lease_id
FROM current_work_order w
LEFT JOIN current_lease l ON w.property_id = l.property_id AND created_date BETWEEN lease_start_date AND lease_end_date
GROUP BY work_order_id, w.property_id, created_date
