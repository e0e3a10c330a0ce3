SELECT work_order_id, created_date, completed_date, days_to_complete FROM work_order
