SELECT postal_code, any_value(postal_key) AS postal_key, count(*) AS rows
FROM typed_sales
GROUP BY postal_code
