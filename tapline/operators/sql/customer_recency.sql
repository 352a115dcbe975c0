WITH dated AS (
    SELECT * FROM typed_sales
    WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2018-01-01' AND DATE '2030-12-31'
),
latest AS (SELECT max(sale_date) AS day FROM dated),
per_customer AS (
    SELECT customer_id, max(sale_date) AS last_purchase, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS amount
    FROM dated GROUP BY 1
)
SELECT customer_id, last_purchase,
    CAST((year(l.day) * 12 + month(l.day)) - (year(last_purchase) * 12 + month(last_purchase)) AS INTEGER) AS months_since,
    CASE
        WHEN (year(l.day) * 12 + month(l.day)) - (year(last_purchase) * 12 + month(last_purchase)) <= 2 THEN 'active'
        WHEN (year(l.day) * 12 + month(l.day)) - (year(last_purchase) * 12 + month(last_purchase)) <= 5 THEN 'lapsing'
        ELSE 'lapsed'
    END AS recency,
    lines, amount
FROM per_customer, latest l
