WITH months AS (
    SELECT g.sk_goal, g.brand_desc, g.year, g.goal, m.month
    FROM goal_members g, (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
),
sold AS (
    SELECT sk_goal, CAST(month(date) AS INTEGER) AS month, sum(amount) AS amount
    FROM fact
    WHERE sk_goal <> -1
    GROUP BY 1, 2
),
running AS (
    SELECT m.brand_desc, m.year, m.month, m.goal, coalesce(s.amount, 0) AS amount,
        sum(coalesce(s.amount, 0)) OVER (PARTITION BY m.sk_goal ORDER BY m.month) AS cumulative
    FROM months m
    LEFT JOIN sold s ON s.sk_goal = m.sk_goal AND s.month = m.month
)
SELECT brand_desc, year, month, CAST(amount AS DOUBLE) AS amount, CAST(cumulative AS DOUBLE) AS cumulative_amount,
    goal,
    CASE WHEN goal <> 0
        THEN CAST(round(CAST(CAST(cumulative AS DOUBLE) / goal AS DECIMAL(38,10)), 4) AS DOUBLE)
    END AS cumulative_attainment
FROM running
