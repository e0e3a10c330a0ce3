SELECT wo_id, updated_at, landed_at
FROM raw_work_order
WHERE updated_at > (SELECT january FROM marks WHERE table_name = 'WORK_ORDER')
