WITH used AS (
    SELECT postal_key, count(*) AS rows FROM typed_sales WHERE postal_key IS NOT NULL GROUP BY 1
),
attempts AS (
    SELECT postal_key, count(DISTINCT requested_at) AS attempts FROM postal_responses GROUP BY 1
)
SELECT u.postal_key, r.status AS last_status, coalesce(a.attempts, 0) AS attempts, u.rows
FROM used u
LEFT JOIN latest_reply r ON r.postal_key = u.postal_key
LEFT JOIN attempts a ON a.postal_key = u.postal_key
WHERE r.postal_key IS NULL OR r.status IS NULL OR r.status <> 200
