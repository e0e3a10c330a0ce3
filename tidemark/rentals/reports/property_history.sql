WITH versions AS (
    SELECT *, (market_code, property_status, list_price_usd) AS state
    FROM property
    WHERE property_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY property_id, updated_at)
),
starts AS (
    FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY property_id ORDER BY updated_at)
)
SELECT property_id, (row_number() OVER in_time)::INT AS version, market_code, property_status, list_price_usd,
       updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY property_id ORDER BY updated_at)
