SELECT brand_id, brand_desc, sk_brand FROM dim_brand_m
