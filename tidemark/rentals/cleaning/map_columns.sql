SELECT * EXCLUDE (landed_at, recency) FROM property
