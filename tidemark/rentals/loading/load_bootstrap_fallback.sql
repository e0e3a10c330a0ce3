WITH counts AS (
    SELECT count(*) AS everything, count(*) FILTER (changed_at > '1900-01-01') AS timed,
           count(*) FILTER (landed_at < '2025-01-01') AS earlier, count(*) FILTER (changed_at > january) AS newer
    FROM all_rows JOIN marks USING (table_name)
    WHERE table_name = 'WORK_ORDER'
)
SELECT unnest(['missing', 'unmapped', 'forced']) AS scenario, 'full' AS load_mode, 'incremental' AS load_strategy,
       everything AS rows_loaded, everything AS target_rows
FROM counts
UNION ALL SELECT 'empty', 'append', 'incremental', timed, timed FROM counts
UNION ALL SELECT 'filled', 'append', 'incremental', newer, earlier + newer FROM counts
