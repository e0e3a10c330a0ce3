WITH earlier AS (
    FROM property WHERE landed_at < '2025-01-01' QUALIFY recency = min(recency) OVER (PARTITION BY property_id)
)
SELECT n.property_id, if(o.property_id IS NULL, 'added', 'changed') AS change_type,
       if(o.property_id IS NULL, NULL, concat_ws(',',
           if(o.market_code IS DISTINCT FROM n.market_code, 'market_code', NULL),
           if(o.square_footage IS DISTINCT FROM n.square_footage, 'square_footage', NULL),
           if(o.bedroom_count IS DISTINCT FROM n.bedroom_count, 'bedroom_count', NULL),
           if(o.bathroom_count IS DISTINCT FROM n.bathroom_count, 'bathroom_count', NULL),
           if(o.list_price_usd IS DISTINCT FROM n.list_price_usd, 'list_price_usd', NULL),
           if(o.property_status IS DISTINCT FROM n.property_status, 'property_status', NULL),
           if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL))) AS changed_columns,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM current_property n LEFT JOIN earlier o ON n.property_id = o.property_id
WHERE changed_columns IS DISTINCT FROM ''
