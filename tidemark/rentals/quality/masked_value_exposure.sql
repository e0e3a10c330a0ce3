WITH sets AS (
    SELECT unnest(['first_name', 'last_name', 'email_address', 'phone_number', 'first_name,last_name']) AS column_set,
           unnest(range(1, 6)) AS position
),
sizes AS (
    SELECT column_set,
           [first_name, last_name, email_address, phone_number, first_name || last_name][position] AS digest,
           count(*) AS n
    FROM resident, sets
    WHERE digest IS NOT NULL
    GROUP BY ALL
)
SELECT column_set, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS group_count,
       count(*) FILTER (n = 1) AS unique_rows, coalesce(max(n), 0) AS largest_group
FROM sets LEFT JOIN sizes USING (column_set)
GROUP BY column_set
