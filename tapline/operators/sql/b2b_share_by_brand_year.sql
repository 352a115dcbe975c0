WITH per_brand AS (
    SELECT brand_id, CAST(year(sale_date) AS INTEGER) AS year, sum(amount) AS amount,
        coalesce(sum(amount) FILTER (WHERE b2b_status), 0) AS b2b
    FROM typed_sales
    WHERE brand_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, year, CAST(amount AS DOUBLE) AS amount, CAST(b2b AS DOUBLE) AS b2b_amount,
    CASE WHEN amount > 0
        THEN CAST(round(CAST(CAST(b2b AS DOUBLE) / CAST(amount AS DOUBLE) AS DECIMAL(38,10)), 4) AS DOUBLE)
        ELSE 0 END AS b2b_share
FROM per_brand
