WITH states AS (
    SELECT step::INT AS step, count(recency) AS target_rows, coalesce(max(changed_at), '1900-01-01') AS high_water_mark
    FROM range(1, 5) steps (step)
    LEFT JOIN (FROM all_rows JOIN marks USING (table_name) WHERE table_name = 'WORK_ORDER')
        ON landed_at < '2025-01-01' OR (changed_at > january AND (step = 4 OR (step = 2 AND landed_at < '2025-07-01')))
    GROUP BY step
)
SELECT step, target_rows - lag(target_rows, 1, 0) OVER (ORDER BY step) AS row_change, target_rows, high_water_mark
FROM states
