SELECT prop_id, text AS raw_text, if(verdict = 'fit', try_cast(text AS DOUBLE), NULL) AS converted,
       if(verdict IN ('fit', 'null'), NULL, verdict) AS fault
FROM import_rows JOIN import_values USING (row_id)
WHERE name = 'bath_cnt'
