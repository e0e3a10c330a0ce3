SELECT inspection_id, i.property_id, inspection_date, work_order_id,
       date_diff('day', inspection_date, created_date) AS days_to_followup
FROM current_inspection i
LEFT JOIN current_work_order w
    ON i.property_id = w.property_id AND created_date BETWEEN inspection_date AND inspection_date + 30
WHERE pass_fail_indicator = 'FAIL'
QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY created_date, work_order_id) = 1
