-- Not stated: received_at, which depends on the session's time zone.
WITH visits AS (
    SELECT line_id, max(text) FILTER (name = 'insp_id') AS inspection_id,
           sha256(max(text) FILTER (name = 'inspector_id')) AS inspector_ref,
           max(moment) FILTER (name = 'insp_ts') AS visited_at, max(text) FILTER (name = 'device') AS device
    FROM (FROM feed_objects WHERE body IS NOT NULL)
    LEFT JOIN feed_values USING (line_id) LEFT JOIN conversions USING (text)
    GROUP BY line_id
),
batched AS (
    SELECT visits.*, if(landed_at < '2025-01-01', 'b1', 'b2') AS batch_id
    FROM visits JOIN raw_inspection_feed USING (line_id)
)
SELECT line_id, inspection_id, inspector_ref, visited_at,
       round((device ->> '$.build')::DECIMAL(38, 9))::BIGINT AS device_build, json(device)::VARCHAR AS device_json,
       batch_id
FROM batched
WHERE batch_id = 'b1'
   OR visited_at > (SELECT coalesce(max(visited_at), '1900-01-01') FROM batched WHERE batch_id = 'b1')
