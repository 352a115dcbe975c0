SELECT a.state, b.brand_id, b.brand_desc, o.year, count(*) AS customers,
    CAST(sum(CAST(o.customer_amount AS DECIMAL(20,2))) AS DOUBLE) AS customer_amount,
    CAST(sum(o.allocated_exact) AS DOUBLE) AS allocated_goal
FROM allocation_out o
JOIN dim_customer_m c ON c.sk_customer = o.sk_customer
JOIN dim_address_m a ON a.zip_code = coalesce(c.zip_code, 'N/A')
JOIN dim_brand_m b ON b.sk_brand = o.sk_brand
GROUP BY 1, 2, 3, 4
