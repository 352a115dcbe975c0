SELECT customer_id, count(DISTINCT postal_key) AS postal_keys, min(postal_key) AS first_key,
    max(postal_key) AS last_key, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS amount
FROM typed_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT postal_key) >= 2
