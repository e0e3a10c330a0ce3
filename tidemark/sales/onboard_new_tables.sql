SELECT o_orderkey AS order_id, o_totalprice AS total_price, sha256(o_custkey::VARCHAR) AS customer_ref,
       o_orderdate::DATE AS order_date, year(o_orderdate)::INT AS order_year,
       (order_year >= 2000 AND o_orderstatus = 'O') IS TRUE AS is_recent_open,
       'ORDERS' AS source_table_name, 'manual' AS batch_id
FROM orders
