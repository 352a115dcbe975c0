WITH bought AS (
    SELECT customer_id, brand_desc, CAST(year(date) AS INTEGER) AS year, sum(amount) AS amount
    FROM fact_rows WHERE brand_desc IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT b.customer_id, g.brand_desc, g.year, g.goal, b.amount AS base, coalesce(a.amount, 0) AS actual,
        g.goal * CAST(b.amount AS DOUBLE) / CAST(sum(b.amount) OVER (PARTITION BY g.brand_desc, g.year) AS DOUBLE) AS target
    FROM goal_members g
    JOIN bought b ON b.brand_desc = g.brand_desc AND b.year = g.year - 1 AND b.amount > 0
    LEFT JOIN bought a ON a.customer_id = b.customer_id AND a.brand_desc = g.brand_desc AND a.year = g.year
)
SELECT customer_id, brand_desc, year, CAST(base AS DOUBLE) AS base_amount,
    CAST(round(CAST(target AS DECIMAL(38,8)), 2) AS DOUBLE) AS target_amount,
    CAST(actual AS DOUBLE) AS actual_amount,
    CASE WHEN goal <> 0 THEN CAST(round(CAST(CAST(actual AS DOUBLE) / target AS DECIMAL(38,10)), 4) AS DOUBLE) END AS attainment
FROM shares
