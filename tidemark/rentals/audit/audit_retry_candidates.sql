SELECT DISTINCT table_name FROM loads WHERE recency_rank = 1 AND failed
