SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT sk_customer) AS customers
FROM fact
GROUP BY 1
