SELECT market_code, day::DATE AS backlog_date, count(*) FILTER (created_date = day) AS opened,
       count(*) FILTER (completed_date = day) AS completed,
       count(*) FILTER (created_date <= day AND (completed_date IS NULL OR completed_date > day)) AS open_orders
FROM (FROM current_work_order LEFT JOIN current_property USING (property_id)),
     range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) days (day)
WHERE work_order_status IS DISTINCT FROM 'CANCELLED' AND created_date IS NOT NULL
  AND (completed_date < created_date) IS NOT TRUE
GROUP BY market_code, day
