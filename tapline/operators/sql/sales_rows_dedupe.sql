SELECT DISTINCT source_file, row_num, customer_id, postal_code, doc_date, material_id, b2b_status,
    material_packaging, material_type, brand_id, brand_desc, amount, loaded_at
FROM sales_rows
