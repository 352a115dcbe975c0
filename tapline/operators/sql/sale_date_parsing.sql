SELECT doc_date, any_value(sale_date) AS sale_date, count(*) AS rows
FROM typed_sales
GROUP BY doc_date
