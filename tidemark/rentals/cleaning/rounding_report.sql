WITH targets (table_name, position, column_name, digits, decimals) AS (
    VALUES ('PROPERTY', 1, 'square_footage', 18, 0), ('PROPERTY', 2, 'list_price_usd', 10, 2),
           ('RESIDENT', 1, 'monthly_rent_usd', 8, 2),
           ('WORK_ORDER', 1, 'estimated_cost_usd', 8, 2), ('WORK_ORDER', 2, 'actual_cost_usd', 8, 2),
           ('LEASE', 1, 'monthly_rent_usd', 8, 2), ('LEASE', 2, 'security_deposit_usd', 8, 2),
           ('INSPECTION', 1, 'overall_score', 3, 2), ('INSPECTION', 2, 'interior_score', 3, 2),
           ('INSPECTION', 3, 'exterior_score', 3, 2)
),
raw_amounts (table_name, amounts) AS (
    SELECT 'PROPERTY', [sqft, list_price]::DECIMAL(30, 6)[] FROM raw_property
    UNION ALL SELECT 'RESIDENT', [monthly_rent] FROM raw_resident
    UNION ALL SELECT 'WORK_ORDER', [estimated_cost, actual_cost] FROM raw_work_order
    UNION ALL SELECT 'LEASE', [mth_rent_amt, security_dep] FROM raw_lease
    UNION ALL SELECT 'INSPECTION', [overall_score, interior_score, exterior_score] FROM raw_inspection
),
rounded AS (
    SELECT table_name, column_name, amounts[position] AS sent,
           if(decimals = 0, round(sent), round(sent, 2)) AS cleaned, abs(cleaned) < pow(10, digits) AS fits
    FROM targets LEFT JOIN raw_amounts USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (fits) AS value_count,
       count(*) FILTER (fits AND cleaned <> sent) AS rounded_count,
       (sum(sent) FILTER (fits))::DECIMAL(38, 6) AS raw_total,
       (sum(cleaned) FILTER (fits))::DECIMAL(38, 6) AS cleaned_total
FROM rounded
GROUP BY table_name, column_name
