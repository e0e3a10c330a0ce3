SELECT table_name, column_name, orphan.parent_id AS orphan_value, count(*) AS child_rows,
       repaired.parent_id AS repaired_value
FROM (FROM links ANTI JOIN parents USING (parent_table, parent_id)) orphan
LEFT JOIN parents repaired
    ON repaired.parent_table = orphan.parent_table
   AND repaired.parent_id = translate(
       trim(orphan.parent_id, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
