WITH converted AS (
    SELECT max(text) FILTER (name = 'prop_id') AS property_id, max(text) FILTER (name = 'mkt_cd') AS market_code,
           try_cast(round(max(number) FILTER (name = 'sqft')) AS BIGINT) AS square_footage,
           try_cast(round(max(number) FILTER (name = 'bed_cnt')) AS BIGINT) AS bedroom_count,
           try_cast(max(text) FILTER (name = 'bath_cnt') AS DOUBLE) AS bathroom_count,
           try_cast(round(max(number) FILTER (name = 'list_price'), 2) AS DECIMAL(12, 2)) AS list_price_usd,
           max(text) FILTER (name = 'prop_status') AS property_status,
           max(moment) FILTER (name = 'created_dt') AS created_at,
           max(moment) FILTER (name = 'updated_dt') AS updated_at, landed_at
    FROM import_values
    GROUP BY row_id, landed_at
    HAVING bool_and(verdict IN ('fit', 'null')) AND property_id IS NOT NULL
),
candidates AS (
    SELECT * EXCLUDE (landed_at) FROM converted
    QUALIFY row_number() OVER (
        PARTITION BY property_id
        ORDER BY updated_at DESC, landed_at DESC, market_code DESC, square_footage DESC, bedroom_count DESC,
                 bathroom_count DESC, list_price_usd DESC, property_status DESC, created_at DESC
    ) = 1
),
merged AS (
    SELECT c.*, if(p.property_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM candidates c LEFT JOIN current_property p ON c.property_id = p.property_id
    WHERE p.property_id IS NULL OR c.updated_at > coalesce(p.updated_at, '-infinity')
)
FROM merged
UNION ALL
SELECT * EXCLUDE (landed_at, recency), 'unchanged' FROM current_property ANTI JOIN merged USING (property_id)
