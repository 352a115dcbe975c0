SELECT zip_code, city, state, sk_address FROM dim_address_m
