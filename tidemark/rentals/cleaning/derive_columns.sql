SELECT work_order_id, priority_code, days_to_complete,
       coalesce(MAP {'P1': 1, 'P2': 3, 'P3': 7}[priority_code], 30) AS allowed_days,
       days_to_complete > allowed_days AS finished_late
FROM work_order
