WITH judged AS (
    SELECT *, (landed_at < '2025-01-01' OR changed_at > january) IS TRUE AS kept
    FROM all_rows JOIN marks USING (table_name)
    WHERE table_name <> 'RESIDENT'
)
SELECT table_name, date_trunc('month', changed_at)::DATE AS change_month, count(*) AS source_rows,
       count(*) FILTER (kept) AS target_rows, count(*) FILTER (NOT kept) AS missing_rows,
       count(DISTINCT record_id) FILTER (NOT ever_kept) AS lost_ids
FROM (SELECT *, bool_or(kept) OVER (PARTITION BY table_name, record_id) AS ever_kept FROM judged)
GROUP BY ALL
