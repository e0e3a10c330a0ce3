SELECT insp_id AS inspection_id, prop_id AS property_id, insp_type AS inspection_type, insp_dt AS inspection_date,
       insp_ts AS inspected_at, sha256(r.inspector_id) AS inspector_id,
       if(landed_at < '2025-01-01', round(r.overall_score, 2), r.overall_score)::DECIMAL(6, 3) AS overall_score,
       round(r.interior_score, 2)::DECIMAL(5, 2) AS interior_score,
       round(r.exterior_score, 2)::DECIMAL(5, 2) AS exterior_score, pass_fail_ind AS pass_fail_indicator,
       if(landed_at < '2025-01-01', NULL, landed_at) AS received_at,
       CASE WHEN r.overall_score >= 90 THEN 'A' WHEN r.overall_score >= 80 THEN 'B' WHEN r.overall_score >= 70 THEN 'C'
            WHEN r.overall_score >= 60 THEN 'D' ELSE 'F' END AS inspection_grade,
       year(insp_dt)::INT AS inspection_year, if(landed_at < '2025-01-01', 'b1', 'b2') AS batch_id
FROM raw_inspection r
WHERE landed_at < '2025-01-01' OR insp_ts > (SELECT january FROM marks WHERE table_name = 'INSPECTION')
