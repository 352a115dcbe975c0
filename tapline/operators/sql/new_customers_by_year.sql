WITH years AS (
    SELECT DISTINCT customer_id, CAST(year(sale_date) AS INTEGER) AS year
    FROM typed_sales
    WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2018-01-01' AND DATE '2030-12-31'
),
firsts AS (
    SELECT *, min(year) OVER (PARTITION BY customer_id) AS first_year FROM years
)
SELECT year, count(*) AS active_customers,
    count(*) FILTER (WHERE year = first_year) AS new_customers,
    count(*) - count(*) FILTER (WHERE year = first_year) AS returning_customers
FROM firsts
GROUP BY year
