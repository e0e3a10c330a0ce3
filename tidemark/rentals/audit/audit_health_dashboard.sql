SELECT ['table_day', 'table', 'day', 'total'][grouping(table_name, load_date) + 1] AS level, table_name, load_date,
       count(*) AS loads, count(*) FILTER (health_status = 'FAILED') AS failed_loads,
       count(*) FILTER (health_status = 'EMPTY_LOAD') AS empty_loads,
       count(*) FILTER (health_status = 'HEALTHY') AS healthy_loads,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded, avg(duration_seconds) AS avg_duration_seconds
FROM (SELECT *, started_at::DATE AS load_date FROM loads)
GROUP BY CUBE (table_name, load_date)
