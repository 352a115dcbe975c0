SELECT b.brand_id, b.brand_desc, strftime(f.date, '%Y-%m') AS year_month,
    CAST(sum(f.amount) AS DOUBLE) AS amount,
    CAST(coalesce(sum(f.amount) FILTER (WHERE m.b2b_status), 0) AS DOUBLE) AS b2b_amount,
    count(DISTINCT c.customer_id) AS customers
FROM fact f
JOIN dim_brand_m b ON b.sk_brand = f.sk_brand
JOIN dim_material_m m ON m.sk_material = f.sk_material
JOIN dim_customer_m c ON c.sk_customer = f.sk_customer
GROUP BY 1, 2, 3
