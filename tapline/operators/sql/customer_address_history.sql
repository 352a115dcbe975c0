WITH counted AS (
    SELECT customer_id, sale_date, postal_key, count(*) AS n
    FROM typed_sales
    WHERE customer_id IS NOT NULL AND postal_key IS NOT NULL
      AND sale_date BETWEEN DATE '2018-01-01' AND DATE '2030-12-31'
    GROUP BY ALL
),
day_key AS (
    SELECT customer_id, sale_date, postal_key
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY n DESC, postal_key) = 1
),
changed AS (
    SELECT *
    FROM day_key
    QUALIFY lag(postal_key) OVER (PARTITION BY customer_id ORDER BY sale_date) IS DISTINCT FROM postal_key
)
SELECT customer_id, postal_key AS zip_code, sale_date AS valid_from,
    CAST(lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM changed
