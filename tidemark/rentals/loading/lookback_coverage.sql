SELECT table_name, count(*) FILTER (changed_at <= mark) AS behind_mark_rows, lookback_days,
       count(*) FILTER (changed_at <= mark AND changed_at > mark - to_days(lookback_days)) AS recovered_rows
FROM (SELECT *, unnest([1, 3, 7, 30, 90, 365]) AS lookback_days FROM arrivals)
GROUP BY table_name, lookback_days
