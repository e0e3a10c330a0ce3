WITH judged AS (
    SELECT table_name, property_id, list_count(broken) > 0 AS breaks_any,
           list_has_any(broken, (SELECT list(ordinal) FROM rules WHERE severity = 'error')) AS breaks_error
    FROM all_rows
    WHERE table_name <> 'PROPERTY'
)
SELECT table_name, market_code, count(*) AS row_count, count(*) FILTER (breaks_error) AS error_rows,
       count(*) FILTER (breaks_any AND NOT breaks_error) AS warn_rows,
       count(*) FILTER (NOT breaks_any) / count(*) AS clean_share
FROM judged LEFT JOIN current_property USING (property_id)
GROUP BY ALL
