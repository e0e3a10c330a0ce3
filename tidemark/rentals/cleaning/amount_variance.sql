SELECT work_order_id, actual_cost_usd, estimated_cost_usd, cost_variance_usd FROM work_order
