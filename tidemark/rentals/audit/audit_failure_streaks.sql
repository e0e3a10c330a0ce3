WITH numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_turn AS streak, row_number() OVER in_turn AS turn,
           lead(started_at) OVER in_turn AS next_start
    FROM loads
    WHERE started_at IS NOT NULL
    WINDOW in_turn AS (PARTITION BY table_name ORDER BY started_at, audit_id)
)
SELECT table_name, first(audit_id ORDER BY turn) AS first_audit_id, min(started_at) AS failed_from,
       count(*) AS failed_loads, last(next_start ORDER BY turn) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(failed_from)) // 1000000 AS outage_seconds
FROM numbered
WHERE failed
GROUP BY table_name, streak
