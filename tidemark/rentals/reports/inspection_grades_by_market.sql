SELECT market_code, date_trunc('quarter', inspection_date)::DATE AS quarter_start, inspection_grade,
       count(*) AS inspections, count(*) - count(overall_score) AS unscored,
       count(*) / sum(count(*)) OVER (PARTITION BY market_code, quarter_start) AS grade_share
FROM current_inspection LEFT JOIN current_property USING (property_id)
GROUP BY market_code, quarter_start, inspection_grade
