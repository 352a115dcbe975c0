SELECT CAST(year(date) AS INTEGER) AS year,
    CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
    CAST(sum(amount) AS DOUBLE) AS amount, count(DISTINCT date) AS sale_days, count(*) AS fact_rows
FROM fact
GROUP BY 1, 2
