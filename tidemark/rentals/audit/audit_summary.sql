SELECT * EXCLUDE (failed, recency_rank), started_at::DATE AS load_date, date_trunc('hour', started_at) AS load_hour,
       recency_rank
FROM loads
