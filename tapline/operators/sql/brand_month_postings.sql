WITH posted AS (
    SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month, strftime(sale_date, '%Y-%m') AS sale_month,
        brand_id, count(*) AS lines, coalesce(sum(amount), 0) AS posted
    FROM typed_sales
    WHERE brand_id IS NOT NULL AND sale_date BETWEEN DATE '2018-01-01' AND DATE '2030-12-31'
    GROUP BY ALL
)
SELECT load_month, sale_month, brand_id, lines, CAST(posted AS DOUBLE) AS posted_amount,
    CAST(sum(posted) OVER (PARTITION BY brand_id, sale_month ORDER BY load_month) AS DOUBLE) AS reported_amount
FROM posted
