SELECT vendor_id, count(*) AS completed_orders, avg(days_to_complete) FILTER (days_to_complete >= 0) AS avg_days,
       median(days_to_complete::DOUBLE) FILTER (days_to_complete >= 0) AS median_days,
       sum(actual_cost_usd)::DECIMAL(20, 2) AS actual_cost_total,
       sum(cost_variance_usd)::DECIMAL(21, 2) AS variance_total,
       count(*) FILTER (cost_variance_usd > 0) AS overrun_orders
FROM current_work_order
WHERE work_order_status = 'COMPLETED'
GROUP BY vendor_id
