SELECT line_id,
       CASE WHEN body IS NULL THEN 'malformed' WHEN bad_column IS NULL THEN 'loaded' ELSE 'unfit' END AS outcome,
       bad_column, loaded.* EXCLUDE (line_id)
FROM feed_objects LEFT JOIN feed_faults USING (line_id) LEFT JOIN feed_inspections loaded USING (line_id)
