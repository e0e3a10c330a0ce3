WITH pieces AS (
    SELECT audit_id, table_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(error_message[5:], ', ') AS parts FROM loads WHERE starts_with(error_message, 'QC: '))
),
numbered AS (
    SELECT *, count(*) FILTER (len(string_split(piece, ':')) = 3) OVER (PARTITION BY audit_id ORDER BY position) AS nth
    FROM pieces
),
causes AS (
    SELECT DISTINCT audit_id, string_split(string_agg(piece, ', ' ORDER BY position), ':') AS token
    FROM numbered
    WHERE nth > 0
    GROUP BY audit_id, table_name, nth
    HAVING token[1] = table_name
)
SELECT table_name, coalesce(token[2], 'other') AS check_type, array_to_string(token[3:], ':') AS column_names,
       count(*) AS failed_loads, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM loads LEFT JOIN causes USING (audit_id)
WHERE failed
GROUP BY ALL
