SELECT source_file, row_num, customer_id, brand_id, material_id, doc_date, sale_date, amount, reason
FROM typed_reasoned
WHERE reason IS NOT NULL
