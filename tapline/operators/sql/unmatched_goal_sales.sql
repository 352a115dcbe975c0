WITH sold AS (
    SELECT brand_desc, year, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS amount
    FROM flat WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT s.brand_desc, s.year, 'sales_without_goal' AS side, s.lines, s.amount, CAST(NULL AS DOUBLE) AS goal
FROM sold s
WHERE NOT EXISTS (SELECT 1 FROM goal_members g WHERE g.brand_desc = s.brand_desc AND g.year = s.year)
UNION ALL
SELECT g.brand_desc, g.year, 'goal_without_sales', 0, 0.0, g.goal
FROM goal_members g
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.brand_desc = g.brand_desc AND s.year = g.year)
