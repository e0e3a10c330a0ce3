WITH versions AS (
    SELECT work_order_id, last_updated_at, [work_order_status] AS state
    FROM work_order
    WHERE work_order_id IS NOT NULL AND last_updated_at IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY work_order_id, last_updated_at)
),
stays AS (
    FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY work_order_id ORDER BY last_updated_at)
),
moves AS (
    SELECT state[1] AS from_status, (lead(state) OVER in_time)[1] AS to_status,
           (epoch_us(lead(last_updated_at) OVER in_time) - epoch_us(last_updated_at)) / 3600e6 AS hours
    FROM stays
    WINDOW in_time AS (PARTITION BY work_order_id ORDER BY last_updated_at)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY ALL
