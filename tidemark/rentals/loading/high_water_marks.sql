SELECT table_name, watermark_column, january AS high_water_mark, count(*) FILTER (NOT pending) AS target_rows,
       count(*) FILTER (pending AND changed_at > january) AS new_rows,
       count(*) FILTER (pending AND changed_at = january) AS tied_rows,
       count(*) FILTER (pending AND changed_at < january) AS late_rows,
       count(*) FILTER (pending AND changed_at IS NULL) AS untimed_rows
FROM (VALUES ('PROPERTY', 'updated_at'), ('WORK_ORDER', 'last_updated_at'), ('LEASE', 'modified_timestamp'),
             ('INSPECTION', 'inspection_timestamp')) watermarks (table_name, watermark_column)
JOIN marks USING (table_name)
LEFT JOIN (SELECT *, (landed_at < '2025-01-01') IS NOT TRUE AS pending FROM all_rows) USING (table_name)
GROUP BY ALL
