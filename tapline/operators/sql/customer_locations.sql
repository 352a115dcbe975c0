SELECT c.customer_id, c.zip_code, c.sk_customer, a.city, a.state, a.sk_address
FROM dim_customer_m c
JOIN dim_address_m a ON a.zip_code = coalesce(c.zip_code, 'N/A')
