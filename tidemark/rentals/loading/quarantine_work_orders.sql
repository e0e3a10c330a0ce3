WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM all_rows WHERE table_name = 'WORK_ORDER')
SELECT record_id AS work_order_id, property_id, changed_at AS last_updated_at,
       CASE min(severity) WHEN 'error' THEN 'quarantined' WHEN 'warn' THEN 'warned' ELSE 'clean' END AS disposition,
       string_agg(token, ', ' ORDER BY ordinal) AS failed_rules
FROM (SELECT *, unnest(broken) AS ordinal FROM numbered) LEFT JOIN rules USING (ordinal)
GROUP BY row_id, record_id, property_id, changed_at
