WITH months AS (
    SELECT customer_id,
        CAST(date_trunc('month', sale_date) AS DATE) AS month,
        CAST(sum(amount) AS DOUBLE) / count(amount) AS month_mean,
        CASE WHEN sum(amount) > 0
            THEN CAST(coalesce(sum(CASE WHEN b2b_status THEN amount END), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE)
            ELSE 0 END AS month_share
    FROM typed_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY 1, 2
),
last_purchase AS (
    SELECT customer_id, max(sale_date) AS last_purchase
    FROM typed_sales
    WHERE customer_id IS NOT NULL
    GROUP BY 1
),
lagged AS (
    SELECT l.customer_id, l.last_purchase, m.month_mean, m.month_share,
        (year(l.last_purchase) * 12 + month(l.last_purchase)) - (year(m.month) * 12 + month(m.month)) AS lag
    FROM last_purchase l
    LEFT JOIN months m ON m.customer_id = l.customer_id
)
-- Means are doubles here; casting to n + 6 places before rounding removes
-- binary noise so ties round half away from zero as exact arithmetic does.
SELECT customer_id, max(last_purchase) AS last_purchase,
    CAST(round(CAST(avg(CASE WHEN lag BETWEEN 0 AND 2 THEN month_mean END) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_amount_3m,
    CAST(round(CAST(avg(CASE WHEN lag BETWEEN 0 AND 5 THEN month_mean END) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_amount_6m,
    CAST(round(CAST(avg(CASE WHEN lag BETWEEN 0 AND 2 THEN month_share END) AS DECIMAL(38,10)), 4) AS DOUBLE) AS b2b_share_3m,
    CAST(round(CAST(avg(CASE WHEN lag BETWEEN 0 AND 5 THEN month_share END) AS DECIMAL(38,10)), 4) AS DOUBLE) AS b2b_share_6m
FROM lagged
GROUP BY 1
