WITH codes AS (
    SELECT date_trunc('month', landed_at)::DATE AS month,
           unnest(['work_order_type', 'work_order_status', 'priority_code']) AS column_name,
           unnest([work_order_type, work_order_status, priority_code]) AS code
    FROM work_order
),
categories AS (
    SELECT column_name, landed_month, code, count(*) FILTER (month = landed_month) AS recent,
           count(*) FILTER (month <> landed_month) AS usual
    FROM (SELECT DISTINCT month AS landed_month FROM codes WHERE year(month) > 2024)
    JOIN codes ON month = landed_month OR year(month) = 2024
    GROUP BY ALL
),
shares AS (
    SELECT *, (recent + 1) / sum(recent + 1) OVER both_sides AS p, (usual + 1) / sum(usual + 1) OVER both_sides AS q
    FROM categories
    WINDOW both_sides AS (PARTITION BY column_name, landed_month)
)
SELECT column_name, landed_month, sum(recent)::BIGINT AS row_count, count(*) FILTER (usual = 0) AS new_values,
       sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
