SELECT source_file, count(*) AS lines, count(DISTINCT row_num) AS distinct_lines,
    count(*) FILTER (WHERE sale_date IS NULL) AS bad_date_lines,
    CAST(sum(amount) AS DOUBLE) AS amount, min(loaded_at) AS loaded_at,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM typed_sales
GROUP BY source_file
