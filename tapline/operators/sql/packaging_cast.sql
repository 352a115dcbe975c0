SELECT material_packaging, any_value(packaging_int) AS packaging_int, count(*) AS rows
FROM typed_sales
GROUP BY material_packaging
