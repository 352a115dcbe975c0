SELECT material_id,
    count(*) FILTER (WHERE b2b_status) AS b2b_lines,
    count(*) FILTER (WHERE NOT b2b_status) AS other_lines,
    count(*) FILTER (WHERE b2b_status IS NULL) AS unknown_lines,
    CAST(coalesce(sum(amount) FILTER (WHERE b2b_status), 0) AS DOUBLE) AS b2b_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE NOT b2b_status), 0) AS DOUBLE) AS other_amount
FROM sales_rows
WHERE material_id IS NOT NULL
GROUP BY material_id
HAVING count(*) FILTER (WHERE b2b_status) > 0 AND count(*) FILTER (WHERE NOT b2b_status) > 0
