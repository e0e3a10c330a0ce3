-- Not stated: file_count, which depends on the layout.
SELECT created_date, count(*) AS row_count, sum(actual_cost_usd)::DECIMAL(20, 2) AS actual_cost_total
FROM work_order
GROUP BY created_date
