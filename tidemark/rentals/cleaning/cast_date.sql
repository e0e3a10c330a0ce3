SELECT prop_id, text AS raw_text, moment::DATE AS converted, if(verdict IN ('fit', 'null'), NULL, verdict) AS fault
FROM import_rows JOIN import_values USING (row_id)
WHERE name = 'created_dt'
