-- In cents, "within three standard deviations" is a comparison of whole numbers.
WITH RECURSIVE remaining (pass, work_order_type, cents) AS (
    SELECT 0, work_order_type, (actual_cost_usd * 100)::HUGEINT
    FROM current_work_order
    WHERE actual_cost_usd IS NOT NULL
    UNION ALL
    SELECT pass + 1, work_order_type, cents
    FROM (
        SELECT *, count(*) OVER kind AS n, sum(cents) OVER kind AS total, sum(cents * cents) OVER kind AS squares
        FROM remaining
        WINDOW kind AS (PARTITION BY work_order_type)
    )
    WHERE pass < 10 AND (n * cents - total) * (n * cents - total) <= 9 * (n * squares - total * total)
),
passes AS (
    SELECT pass, work_order_type, count(*) AS n, min(cents) AS low, max(cents) AS high, avg(cents) AS mean
    FROM remaining
    GROUP BY ALL
)
SELECT work_order_type, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept_orders,
       max(n) - min(n) AS removed_orders,
       (arg_max(low, pass)::BIGINT * 0.01)::DECIMAL(10, 2) AS min_cost,
       (arg_max(high, pass)::BIGINT * 0.01)::DECIMAL(10, 2) AS max_cost, arg_max(mean, pass) / 100 AS mean_cost
FROM passes
GROUP BY work_order_type
