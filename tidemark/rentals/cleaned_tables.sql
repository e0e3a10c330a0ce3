-- Views that the jobs' plain SQL builds on: cleaned rows, latest records, converted text and check results.
-- In each cleaned view, "recency" numbers the versions of a record from its latest.
WITH property AS (
    SELECT prop_id AS property_id, mkt_cd AS market_code, round(sqft)::BIGINT AS square_footage,
           bed_cnt::BIGINT AS bedroom_count, bath_cnt::DOUBLE AS bathroom_count,
           try_cast(round(list_price::DECIMAL(38, 4), 2) AS DECIMAL(12, 2)) AS list_price_usd,
           prop_status AS property_status, created_dt AS created_at, updated_dt AS updated_at, landed_at,
           row_number() OVER (
               PARTITION BY prop_id
               ORDER BY updated_dt DESC, landed_at DESC, mkt_cd DESC, sqft DESC, bed_cnt DESC, bath_cnt DESC,
                        list_price DESC, prop_status DESC, created_dt DESC
           ) AS recency
    FROM raw_property
),
resident AS (
    SELECT res_id AS resident_id, prop_id AS property_id, sha256(first_nm) AS first_name,
           sha256(last_nm) AS last_name, sha256(email_addr) AS email_address, sha256(phone_num) AS phone_number,
           lease_start_dt AS lease_start_date, lease_end_dt AS lease_end_date,
           try_cast(round(monthly_rent::DECIMAL(38, 4), 2) AS DECIMAL(10, 2)) AS monthly_rent_usd, landed_at,
           row_number() OVER (
               PARTITION BY res_id
               ORDER BY landed_at DESC, prop_id DESC, first_nm DESC, last_nm DESC, email_addr DESC, phone_num DESC,
                        lease_start_dt DESC, lease_end_dt DESC, monthly_rent DESC
           ) AS recency
    FROM raw_resident
),
work_order AS (
    SELECT wo_id AS work_order_id, prop_id AS property_id, wo_type AS work_order_type,
           wo_status AS work_order_status, priority_cd AS priority_code,
           created_dt::DATE AS created_date, completed_dt::DATE AS completed_date,
           try_cast(round(estimated_cost::DECIMAL(38, 4), 2) AS DECIMAL(10, 2)) AS estimated_cost_usd,
           try_cast(round(actual_cost::DECIMAL(38, 4), 2) AS DECIMAL(10, 2)) AS actual_cost_usd,
           vendor_id, updated_at AS last_updated_at,
           date_diff('day', created_date, completed_date) AS days_to_complete,
           (actual_cost_usd - estimated_cost_usd)::DECIMAL(11, 2) AS cost_variance_usd, landed_at,
           row_number() OVER (
               PARTITION BY wo_id
               ORDER BY updated_at DESC, landed_at DESC, prop_id DESC, wo_type DESC, wo_status DESC, priority_cd DESC,
                        created_dt DESC, completed_dt DESC, estimated_cost DESC, actual_cost DESC, vendor_id DESC
           ) AS recency
    FROM raw_work_order
),
lease AS (
    SELECT lease_id, prop_id AS property_id, primary_res_id AS primary_resident_id, lease_type,
           lease_stat AS lease_status, start_dt AS lease_start_date, end_dt AS lease_end_date,
           try_cast(round(mth_rent_amt::DECIMAL(38, 4), 2) AS DECIMAL(10, 2)) AS monthly_rent_usd,
           try_cast(round(security_dep::DECIMAL(38, 4), 2) AS DECIMAL(10, 2)) AS security_deposit_usd,
           modified_ts AS modified_timestamp, date_diff('month', start_dt, end_dt) AS lease_term_months, landed_at,
           row_number() OVER (
               PARTITION BY lease_id
               ORDER BY modified_ts DESC, landed_at DESC, prop_id DESC, primary_res_id DESC, lease_type DESC,
                        lease_stat DESC, start_dt DESC, end_dt DESC, mth_rent_amt DESC, security_dep DESC
           ) AS recency
    FROM raw_lease
),
inspection AS (
    SELECT insp_id AS inspection_id, prop_id AS property_id, insp_type AS inspection_type,
           insp_dt AS inspection_date, insp_ts AS inspection_timestamp, inspector_id,
           try_cast(round(r.overall_score::DECIMAL(38, 4), 2) AS DECIMAL(5, 2)) AS overall_score,
           try_cast(round(r.interior_score::DECIMAL(38, 4), 2) AS DECIMAL(5, 2)) AS interior_score,
           try_cast(round(r.exterior_score::DECIMAL(38, 4), 2) AS DECIMAL(5, 2)) AS exterior_score,
           pass_fail_ind AS pass_fail_indicator, notes_txt AS inspection_notes,
           CASE WHEN r.overall_score IS NULL OR r.overall_score < 60 THEN 'F'
                ELSE ['D', 'C', 'B', 'A'][least(floor(r.overall_score)::BIGINT // 10 - 5, 4)] END AS inspection_grade,
           landed_at,
           row_number() OVER (
               PARTITION BY insp_id
               ORDER BY insp_ts DESC, landed_at DESC, prop_id DESC, insp_type DESC, insp_dt DESC, inspector_id DESC,
                        r.overall_score DESC, r.interior_score DESC, r.exterior_score DESC, pass_fail_ind DESC,
                        notes_txt DESC
           ) AS recency
    FROM raw_inspection r
),
current_property AS (FROM property WHERE recency = 1 AND property_id IS NOT NULL),
current_resident AS (FROM resident WHERE recency = 1 AND resident_id IS NOT NULL),
current_work_order AS (FROM work_order WHERE recency = 1 AND work_order_id IS NOT NULL),
current_lease AS (FROM lease WHERE recency = 1 AND lease_id IS NOT NULL),
current_inspection AS (FROM inspection WHERE recency = 1 AND inspection_id IS NOT NULL),
spec_tables (table_name, position, load_strategy) AS (
    VALUES ('PROPERTY', 1, 'incremental'), ('RESIDENT', 2, 'full_refresh'), ('WORK_ORDER', 3, 'incremental'),
           ('LEASE', 4, 'incremental'), ('INSPECTION', 5, 'incremental')
),
month_starts AS (SELECT range::DATE AS as_of FROM range(DATE '2024-02-01', DATE '2026-02-01', INTERVAL 1 MONTH)),
-- The 35 rules in report order.
rules AS (
    SELECT *, if(check_type IN ('not_null', 'unique'), 'error', 'warn') AS severity,
           concat_ws(':', table_name, check_type, split_part(detail, ' ', 1)) AS token
    FROM (VALUES
        (1, 'PROPERTY', 'not_null', 'PROPERTY_ID'),
        (2, 'PROPERTY', 'not_null', 'MARKET_CODE'),
        (3, 'PROPERTY', 'not_null', 'PROPERTY_STATUS'),
        (4, 'PROPERTY', 'unique', 'PROPERTY_ID'),
        (5, 'PROPERTY', 'range', 'SQUARE_FOOTAGE [100,20000]'),
        (6, 'PROPERTY', 'range', 'LIST_PRICE_USD [0,5000000]'),
        (7, 'RESIDENT', 'not_null', 'RESIDENT_ID'),
        (8, 'RESIDENT', 'not_null', 'PROPERTY_ID'),
        (9, 'RESIDENT', 'not_null', 'LEASE_START_DATE'),
        (10, 'RESIDENT', 'unique', 'RESIDENT_ID'),
        (11, 'RESIDENT', 'referential', 'PROPERTY_ID -> PROPERTY.PROPERTY_ID'),
        (12, 'RESIDENT', 'range', 'MONTHLY_RENT_USD [0,50000]'),
        (13, 'WORK_ORDER', 'not_null', 'WORK_ORDER_ID'),
        (14, 'WORK_ORDER', 'not_null', 'PROPERTY_ID'),
        (15, 'WORK_ORDER', 'not_null', 'WORK_ORDER_STATUS'),
        (16, 'WORK_ORDER', 'unique', 'WORK_ORDER_ID'),
        (17, 'WORK_ORDER', 'accepted_values', 'WORK_ORDER_STATUS'),
        (18, 'WORK_ORDER', 'accepted_values', 'PRIORITY_CODE'),
        (19, 'WORK_ORDER', 'range', 'ACTUAL_COST_USD [0,500000]'),
        (20, 'LEASE', 'not_null', 'LEASE_ID'),
        (21, 'LEASE', 'not_null', 'PROPERTY_ID'),
        (22, 'LEASE', 'not_null', 'LEASE_START_DATE'),
        (23, 'LEASE', 'not_null', 'LEASE_END_DATE'),
        (24, 'LEASE', 'unique', 'LEASE_ID'),
        (25, 'LEASE', 'accepted_values', 'LEASE_STATUS'),
        (26, 'LEASE', 'referential', 'PROPERTY_ID -> PROPERTY.PROPERTY_ID'),
        (27, 'LEASE', 'referential', 'PRIMARY_RESIDENT_ID -> RESIDENT.RESIDENT_ID'),
        (28, 'LEASE', 'range', 'MONTHLY_RENT_USD [500,50000]'),
        (29, 'INSPECTION', 'not_null', 'INSPECTION_ID'),
        (30, 'INSPECTION', 'not_null', 'PROPERTY_ID'),
        (31, 'INSPECTION', 'not_null', 'INSPECTION_DATE'),
        (32, 'INSPECTION', 'unique', 'INSPECTION_ID'),
        (33, 'INSPECTION', 'accepted_values', 'PASS_FAIL_INDICATOR'),
        (34, 'INSPECTION', 'range', 'OVERALL_SCORE [0,100]'),
        (35, 'INSPECTION', 'referential', 'PROPERTY_ID -> PROPERTY.PROPERTY_ID')
    ) listed (ordinal, table_name, check_type, detail)
),
-- The rows of all five tables. "broken" lists the row rules that each breaks, with nulls for the others.
all_rows AS (
    SELECT 'PROPERTY' AS table_name, property_id AS record_id, updated_at AS changed_at, landed_at, recency,
           NULL::VARCHAR AS property_id, NULL::VARCHAR AS resident_id,
           [if(p.property_id IS NULL, 1, NULL), if(market_code IS NULL, 2, NULL), if(property_status IS NULL, 3, NULL),
            if(square_footage NOT BETWEEN 100 AND 20000, 5, NULL),
            if(list_price_usd NOT BETWEEN 0 AND 5000000, 6, NULL)] AS broken
    FROM property p
    UNION ALL
    SELECT 'RESIDENT', resident_id, NULL, landed_at, recency, property_id, NULL,
           [if(resident_id IS NULL, 7, NULL), if(property_id IS NULL, 8, NULL), if(lease_start_date IS NULL, 9, NULL),
            if(monthly_rent_usd NOT BETWEEN 0 AND 50000, 12, NULL)]
    FROM resident
    UNION ALL
    SELECT 'WORK_ORDER', work_order_id, last_updated_at, landed_at, recency, property_id, NULL,
           [if(work_order_id IS NULL, 13, NULL), if(property_id IS NULL, 14, NULL),
            if(work_order_status IS NULL, 15, NULL),
            if(work_order_status NOT IN ('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED', 'ON_HOLD'), 17, NULL),
            if(priority_code NOT IN ('P1', 'P2', 'P3', 'P4'), 18, NULL),
            if(actual_cost_usd NOT BETWEEN 0 AND 500000, 19, NULL)]
    FROM work_order
    UNION ALL
    SELECT 'LEASE', lease_id, modified_timestamp, landed_at, recency, property_id, primary_resident_id,
           [if(lease_id IS NULL, 20, NULL), if(property_id IS NULL, 21, NULL), if(lease_start_date IS NULL, 22, NULL),
            if(lease_end_date IS NULL, 23, NULL),
            if(lease_status NOT IN ('ACTIVE', 'EXPIRED', 'TERMINATED', 'PENDING', 'RENEWED'), 25, NULL),
            if(monthly_rent_usd NOT BETWEEN 500 AND 50000, 28, NULL)]
    FROM lease
    UNION ALL
    SELECT 'INSPECTION', inspection_id, inspection_timestamp, landed_at, recency, property_id, NULL,
           [if(inspection_id IS NULL, 29, NULL), if(property_id IS NULL, 30, NULL),
            if(inspection_date IS NULL, 31, NULL), if(pass_fail_indicator NOT IN ('PASS', 'FAIL', 'N/A'), 33, NULL),
            if(overall_score NOT BETWEEN 0 AND 100, 34, NULL)]
    FROM inspection
),
-- Each table's mark after loading what landed before 2025, and after then appending what landed before July.
marks AS (
    SELECT table_name,
           coalesce(max(changed_at) FILTER (landed_at < '2025-01-01'), '1900-01-01') AS january,
           greatest(january, max(changed_at) FILTER (landed_at < '2025-07-01')) AS july
    FROM spec_tables LEFT JOIN all_rows USING (table_name)
    GROUP BY table_name
),
-- The landed rows of the incremental tables, each with the greatest change time that landed before it.
arrivals AS (
    SELECT table_name, landed_at, changed_at,
           max(changed_at) OVER (
               PARTITION BY table_name ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
           ) AS mark
    FROM all_rows
    WHERE landed_at IS NOT NULL AND table_name <> 'RESIDENT'
),
-- One row per non-null value under a referential rule, with the first landing of its parent.
links AS (
    SELECT c.*, ordinal, split_part(detail, ' ', 1) AS column_name,
           if(ordinal = 27, c.resident_id, c.property_id) AS parent_id,
           if(ordinal = 27, 'RESIDENT', 'PROPERTY') AS parent_table
    FROM all_rows c JOIN rules USING (table_name)
    WHERE check_type = 'referential' AND parent_id IS NOT NULL
),
parents AS (
    SELECT table_name AS parent_table, record_id AS parent_id, min(landed_at) AS parent_landed_at
    FROM all_rows
    GROUP BY ALL
),
report AS (
    SELECT ordinal, table_name, check_type, detail, severity, count(failures.ordinal) AS fail_count,
           CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status, token
    FROM rules LEFT JOIN (
        SELECT unnest(broken) AS ordinal FROM all_rows
        UNION ALL
        SELECT ordinal FROM all_rows JOIN rules USING (table_name)
        WHERE check_type = 'unique' GROUP BY ordinal, record_id HAVING count(*) > 1
        UNION ALL
        SELECT ordinal FROM links ANTI JOIN parents USING (parent_table, parent_id)
    ) failures USING (ordinal)
    GROUP BY ordinal, table_name, check_type, detail, severity, token
),
-- The device feed: each line's last value for each of the eleven keys.
feed_objects AS (
    SELECT line_id, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM raw_inspection_feed
),
feed_values AS (
    SELECT line_id, member.key AS name, member.type IN ('ARRAY', 'OBJECT') AS nested, member.value ->> '$' AS text
    FROM feed_objects, json_each(body) member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
),
-- Every text of the import and the feed with the number and the time it converts to, if any.
conversions AS (
    SELECT text, regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') AS is_number,
           try_cast(if(is_number, trim(text, ' '), NULL) AS DECIMAL(38, 15)) AS number,
           CASE WHEN regexp_full_match(text, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
                THEN try_strptime(trim(text, ' '), '%m/%d/%Y')
                WHEN regexp_full_match(
                    text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)? *')
                THEN try_cast(trim(text, ' ') AS TIMESTAMP) END AS moment
    FROM (
        SELECT unnest([sqft, bed_cnt, bath_cnt, list_price, created_dt, updated_dt]) AS text FROM raw_property_import
        UNION
        SELECT text FROM feed_values
    )
),
import_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM raw_property_import),
import_values AS (
    SELECT row_id, landed_at, name, text, number, moment,
           CASE WHEN text IS NULL THEN 'null'
                WHEN name IN ('prop_id', 'mkt_cd', 'prop_status')
                THEN if(length(text) > MAP {'prop_id': 20, 'mkt_cd': 10, 'prop_status': 50}[name], 'too_long', 'fit')
                WHEN name IN ('created_dt', 'updated_dt') THEN if(moment IS NULL, 'malformed', 'fit')
                WHEN NOT is_number THEN 'malformed'
                WHEN name = 'bath_cnt' THEN if(isfinite(try_cast(text AS DOUBLE)), 'fit', 'overflow')
                WHEN name = 'list_price' THEN if(abs(round(number, 2)) < 1e10::BIGINT, 'fit', 'overflow')
                ELSE if(try_cast(round(number) AS BIGINT) IS NULL, 'overflow', 'fit') END AS verdict
    FROM import_rows UNPIVOT INCLUDE NULLS (
        text FOR name IN (prop_id, mkt_cd, sqft, bed_cnt, bath_cnt, list_price, prop_status, created_dt, updated_dt)
    )
    LEFT JOIN conversions USING (text)
),
feed_columns (name, position, most) AS (
    VALUES ('insp_id', 1, 30), ('prop_id', 2, 20), ('insp_type', 3, 50), ('insp_dt', 4, NULL), ('insp_ts', 5, NULL),
           ('inspector_id', 6, 20), ('overall_score', 7, NULL), ('interior_score', 8, NULL),
           ('exterior_score', 9, NULL), ('pass_fail_ind', 10, 4), ('notes_txt', 11, 4000)
),
feed_faults AS (
    SELECT line_id, arg_min(name, position) AS bad_column
    FROM feed_values JOIN feed_columns USING (name) JOIN conversions USING (text)
    WHERE nested OR length(text) > most OR (name IN ('insp_dt', 'insp_ts') AND moment IS NULL)
       OR (name LIKE '%score' AND NOT coalesce(abs(round(number, 2)) < 1000, false))
    GROUP BY line_id
),
feed_inspections AS (
    SELECT line_id, max(text) FILTER (name = 'insp_id') AS inspection_id,
           max(text) FILTER (name = 'prop_id') AS property_id,
           max(text) FILTER (name = 'insp_type') AS inspection_type,
           (max(moment) FILTER (name = 'insp_dt'))::DATE AS inspection_date,
           max(moment) FILTER (name = 'insp_ts') AS inspection_timestamp,
           max(text) FILTER (name = 'inspector_id') AS inspector_id,
           round(max(number) FILTER (name = 'overall_score'), 2)::DECIMAL(5, 2) AS overall_score,
           round(max(number) FILTER (name = 'interior_score'), 2)::DECIMAL(5, 2) AS interior_score,
           round(max(number) FILTER (name = 'exterior_score'), 2)::DECIMAL(5, 2) AS exterior_score,
           max(text) FILTER (name = 'pass_fail_ind') AS pass_fail_indicator,
           max(text) FILTER (name = 'notes_txt') AS inspection_notes,
           ['F', 'D', 'C', 'B', 'A'][
               least(greatest(floor(max(number) FILTER (name = 'overall_score'))::BIGINT // 10 - 4, 1), 5)
           ] AS inspection_grade
    FROM (FROM feed_objects ANTI JOIN feed_faults USING (line_id) WHERE body IS NOT NULL)
    LEFT JOIN feed_values USING (line_id) LEFT JOIN conversions USING (text)
    GROUP BY line_id
),
loads AS (
    SELECT *, pipeline_status IS NOT DISTINCT FROM 'FAILED' AS failed,
           if(failed, 'FAILED', if(rows_loaded = 0, 'EMPTY_LOAD', 'HEALTHY')) AS health_status,
           rank() OVER (PARTITION BY table_name ORDER BY started_at DESC NULLS FIRST) AS recency_rank
    FROM load_audit_log
)
