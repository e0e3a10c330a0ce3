WITH stored AS (
    SELECT r.*, batch
    FROM all_rows r JOIN marks USING (table_name), range(1, 3) batches (batch)
    WHERE table_name IN ('PROPERTY', 'INSPECTION')
      AND (landed_at < '2025-01-01' OR (batch = 2 AND changed_at > january))
),
failures AS (
    SELECT batch, unnest(broken) AS ordinal FROM stored
    UNION ALL
    SELECT batch, ordinal FROM stored JOIN rules USING (table_name)
    WHERE check_type = 'unique' GROUP BY batch, ordinal, record_id HAVING count(*) > 1
    UNION ALL
    SELECT batch, 35
    FROM (FROM stored WHERE property_id IS NOT NULL)
    ANTI JOIN (SELECT batch, record_id AS property_id FROM stored WHERE table_name = 'PROPERTY')
        USING (batch, property_id)
)
SELECT table_name, check_type, detail, severity, count(*) FILTER (batch = 1) AS failures_before,
       count(*) FILTER (batch = 2) AS failures_now
FROM rules JOIN failures USING (ordinal)
GROUP BY table_name, check_type, detail, severity
HAVING failures_now > failures_before
