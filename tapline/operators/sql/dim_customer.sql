SELECT customer_id, zip_code, sk_customer FROM dim_customer_m
