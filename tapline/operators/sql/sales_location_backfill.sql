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
),
period AS (
    SELECT customer_id, postal_key AS zip_code, sale_date AS valid_from,
        CAST(lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) - INTERVAL 1 DAY AS DATE) AS valid_to
    FROM changed
),
homeless AS (
    SELECT source_file, row_num, customer_id, sale_date, amount
    FROM typed_reasoned
    WHERE reason IS NULL AND postal_key IS NULL
),
-- A day before the first period takes the first one.
day_period AS (
    SELECT d.customer_id, d.sale_date, coalesce(
        (SELECT zip_code FROM period p WHERE p.customer_id = d.customer_id AND d.sale_date >= valid_from
            AND d.sale_date <= coalesce(valid_to, DATE '9999-12-31')),
        (SELECT arg_min(zip_code, valid_from) FROM period p WHERE p.customer_id = d.customer_id)) AS filled_key
    FROM (SELECT DISTINCT customer_id, sale_date FROM homeless) d
)
SELECT h.source_file, h.row_num, h.customer_id, h.sale_date, h.amount, d.filled_key, l.city, l.state
FROM homeless h
JOIN day_period d ON d.customer_id = h.customer_id AND d.sale_date = h.sale_date
LEFT JOIN postal_lookup l ON l.postal_key = d.filled_key
