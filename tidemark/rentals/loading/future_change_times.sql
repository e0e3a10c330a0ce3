SELECT table_name, count(*) FILTER (is_future) AS future_rows, min(landed_at) FILTER (is_future) AS first_landed_at,
       max(changed_at) FILTER (is_future) AS furthest_change,
       count(*) FILTER (NOT is_future AND changed_at <= mark AND mark > landed_at + INTERVAL 1 DAY) AS blocked_rows
FROM (SELECT *, changed_at > landed_at + INTERVAL 1 DAY AS is_future FROM arrivals)
GROUP BY table_name
