WITH per_key AS (
    SELECT postal_key, count(*) AS lines, count(DISTINCT customer_id) AS customers,
        CAST(sum(amount) AS DOUBLE) AS amount
    FROM typed_sales
    GROUP BY postal_key
)
SELECT k.postal_key,
    CASE WHEN k.postal_key IS NULL THEN 'no_key' ELSE p.lookup_status END AS lookup_status,
    k.lines, k.customers, k.amount
FROM per_key k
LEFT JOIN postal_lookup p ON p.postal_key = k.postal_key
WHERE k.postal_key IS NULL OR p.city IS NULL OR p.state IS NULL
