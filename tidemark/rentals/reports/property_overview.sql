SELECT property_id, market_code, property_status,
       (SELECT count(*) FROM current_resident WHERE property_id = p.property_id) AS residents,
       (SELECT count(*) FROM current_lease
        WHERE property_id = p.property_id AND lease_status = 'ACTIVE'
          AND DATE '2025-12-31' BETWEEN lease_start_date AND lease_end_date) AS active_leases,
       (SELECT count(*) FROM current_work_order
        WHERE property_id = p.property_id AND work_order_status IN ('OPEN', 'IN_PROGRESS', 'ON_HOLD'))
           AS open_work_orders,
       (SELECT coalesce(sum(actual_cost_usd), 0)::DECIMAL(20, 2) FROM current_work_order
        WHERE property_id = p.property_id) AS repair_cost_total,
       inspection_date AS last_inspection_date, inspection_grade AS last_grade
FROM current_property p
LEFT JOIN (
    FROM current_inspection WHERE inspection_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY inspection_date DESC, inspection_id DESC) = 1
) USING (property_id)
