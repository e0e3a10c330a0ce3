WITH counts AS (
    SELECT table_name, position, load_strategy, table_name IN ('PROPERTY', 'LEASE') AS chosen,
           count(recency) AS everything, count(*) FILTER (landed_at < '2025-01-01') AS earlier,
           count(*) FILTER (changed_at > january) AS newer
    FROM spec_tables JOIN marks USING (table_name) LEFT JOIN all_rows USING (table_name)
    WHERE table_name <> 'INSPECTION'
    GROUP BY ALL
)
SELECT 's1' AS batch_id, table_name, (row_number() OVER (ORDER BY position))::INT AS load_order, load_strategy,
       earlier AS rows_loaded, earlier AS target_rows
FROM counts WHERE chosen
UNION ALL
SELECT 's2', table_name, position, load_strategy, if(chosen, newer, everything), if(chosen, earlier + newer, everything)
FROM counts
