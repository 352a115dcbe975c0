SELECT a.state, CAST(year(f.date) AS INTEGER) AS year, CAST(sum(f.amount) AS DOUBLE) AS amount,
    count(DISTINCT c.customer_id) AS customers, count(*) AS fact_rows
FROM fact f
JOIN dim_customer_m c ON c.sk_customer = f.sk_customer
JOIN dim_address_m a ON a.zip_code = coalesce(c.zip_code, 'N/A')
GROUP BY 1, 2
