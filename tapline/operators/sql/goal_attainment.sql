WITH achieved AS (
    SELECT sk_goal, sum(amount) AS amount FROM fact WHERE sk_goal <> -1 GROUP BY 1
)
SELECT g.brand_desc, g.year, g.goal, CAST(coalesce(a.amount, 0) AS DOUBLE) AS amount,
    CASE WHEN g.goal <> 0
        THEN CAST(round(CAST(CAST(coalesce(a.amount, 0) AS DOUBLE) / g.goal AS DECIMAL(38,10)), 4) AS DOUBLE)
    END AS attainment
FROM goal_members g
LEFT JOIN achieved a ON a.sk_goal = g.sk_goal
