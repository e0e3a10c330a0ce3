SELECT * EXCLUDE (landed_at, recency), 'b2' AS batch_id FROM property
