SELECT table_name, date_trunc('month', landed_at)::DATE AS landed_month, count(*) AS row_count,
       count(*) - count(changed_at) AS untimed_rows, count(*) FILTER (changed_at <= mark) AS behind_mark_rows,
       list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS median_delay_seconds,
       list(delay ORDER BY delay)[(count(delay) * 99 + 99) // 100] AS p99_delay_seconds
FROM (SELECT *, floor((epoch_us(landed_at) - epoch_us(changed_at)) * 0.000001)::BIGINT AS delay FROM arrivals)
GROUP BY table_name, landed_month
