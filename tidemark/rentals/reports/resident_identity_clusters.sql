WITH RECURSIVE contacts AS (
    FROM (
        SELECT resident_id, unnest([1, 2]) AS kind, unnest([email_address, phone_number]) AS digest
        FROM current_resident
    )
    WHERE digest <> sha256('')
    QUALIFY count(*) OVER (PARTITION BY kind, digest) <= 20
),
reachable (resident_id, other) AS (
    SELECT resident_id, resident_id FROM current_resident
    UNION
    SELECT reachable.resident_id, b.resident_id
    FROM reachable JOIN contacts a ON a.resident_id = other JOIN contacts b USING (kind, digest)
)
SELECT resident_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY resident_id
