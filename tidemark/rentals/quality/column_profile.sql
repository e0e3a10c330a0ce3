-- The outer joins give an empty table one blank row without a recency, so that its columns are listed too.
WITH cells AS (
    SELECT 'PROPERTY' AS table_name, * FROM (
        UNPIVOT (SELECT recency AS counted, [COLUMNS(p.*)::VARCHAR, typeof(COLUMNS(p.*))] AS '\0'
                 FROM range(1) LEFT JOIN property p ON true) ON COLUMNS(* EXCLUDE (counted)))
    UNION ALL SELECT 'RESIDENT', * FROM (
        UNPIVOT (SELECT recency AS counted, [COLUMNS(r.*)::VARCHAR, typeof(COLUMNS(r.*))] AS '\0'
                 FROM range(1) LEFT JOIN resident r ON true) ON COLUMNS(* EXCLUDE (counted)))
    UNION ALL SELECT 'WORK_ORDER', * FROM (
        UNPIVOT (SELECT recency AS counted, [COLUMNS(w.*)::VARCHAR, typeof(COLUMNS(w.*))] AS '\0'
                 FROM range(1) LEFT JOIN work_order w ON true) ON COLUMNS(* EXCLUDE (counted)))
    UNION ALL SELECT 'LEASE', * FROM (
        UNPIVOT (SELECT recency AS counted, [COLUMNS(l.*)::VARCHAR, typeof(COLUMNS(l.*))] AS '\0'
                 FROM range(1) LEFT JOIN lease l ON true) ON COLUMNS(* EXCLUDE (counted)))
    UNION ALL SELECT 'INSPECTION', * FROM (
        UNPIVOT (SELECT recency AS counted, [COLUMNS(i.*)::VARCHAR, typeof(COLUMNS(i.*))] AS '\0'
                 FROM range(1) LEFT JOIN inspection i ON true) ON COLUMNS(* EXCLUDE (counted)))
),
counts AS (
    SELECT table_name, name AS column_name, value[1] AS text, value[2] = 'VARCHAR' AS is_text, count(counted) AS n
    FROM cells
    WHERE name NOT IN ('landed_at', 'recency', 'days_to_complete', 'cost_variance_usd', 'lease_term_months',
                       'inspection_grade')
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, coalesce(max(n) FILTER (text IS NULL), 0) AS null_count,
       count(text) AS distinct_count, coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
       (max(length(text)) FILTER (is_text))::INT AS max_length
FROM counts
GROUP BY ALL
