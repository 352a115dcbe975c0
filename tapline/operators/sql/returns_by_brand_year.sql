WITH per_brand AS (
    SELECT brand_id, CAST(year(sale_date) AS INTEGER) AS year,
        coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS sales,
        coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS returns,
        count(*) FILTER (WHERE amount < 0) AS return_lines
    FROM typed_sales
    WHERE brand_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT brand_id, year, CAST(sales AS DOUBLE) AS sales_amount, CAST(returns AS DOUBLE) AS returns_amount,
    return_lines,
    CASE WHEN sales <> 0
        THEN CAST(round(CAST(CAST(returns AS DOUBLE) / CAST(sales AS DOUBLE) AS DECIMAL(38,10)), 4) AS DOUBLE)
    END AS return_rate
FROM per_brand
