SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
    count(*) AS lines,
    CAST(sum(amount) AS DOUBLE) AS amount,
    CAST(coalesce(sum(CASE WHEN b2b_status THEN amount END), 0) AS DOUBLE) AS b2b_amount,
    CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount,
    CASE WHEN sum(amount) > 0
        THEN CAST(coalesce(sum(CASE WHEN b2b_status THEN amount END), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE)
        ELSE 0 END AS b2b_share
FROM typed_sales
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2
