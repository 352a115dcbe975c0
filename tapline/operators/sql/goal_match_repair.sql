WITH named AS (
    SELECT brand_desc, CAST(year(sale_date) AS INTEGER) AS year, count(*) AS lines,
        CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, lower(nfc_normalize(trim(brand_desc))) AS plain
    FROM typed_reasoned
    WHERE reason IS NULL AND brand_desc IS NOT NULL
    GROUP BY brand_desc, year(sale_date)
)
SELECT n.brand_desc, n.year, count(*) AS candidates,
    CASE WHEN count(*) = 1 THEN min(g.brand_desc) END AS goal_desc,
    CASE WHEN count(*) = 1 THEN min(g.goal) END AS goal,
    n.lines, n.amount
FROM named n
JOIN goal_members g ON g.year = n.year AND lower(nfc_normalize(trim(g.brand_desc))) = n.plain
WHERE NOT EXISTS (SELECT 1 FROM goal_members e WHERE e.brand_desc = n.brand_desc AND e.year = n.year)
GROUP BY n.brand_desc, n.year, n.lines, n.amount
