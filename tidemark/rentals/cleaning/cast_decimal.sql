SELECT prop_id, text AS raw_text, try_cast(round(number, 2) AS DECIMAL(12, 2)) AS converted,
       if(verdict IN ('fit', 'null'), NULL, verdict) AS fault
FROM import_rows JOIN import_values USING (row_id)
WHERE name = 'list_price'
