SELECT material_id, b2b_status, material_packaging, material_type, sk_material FROM dim_material_m
