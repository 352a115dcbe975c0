WITH goal_dim AS (
    SELECT sk_goal FROM goal_members UNION ALL SELECT -1
),
calendar AS (
    SELECT CAST(range AS DATE) AS date FROM range(DATE '2018-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
),
checks AS (
    SELECT 'fact_sales' AS fact_table, 'sk_customer' AS key_column,
        (SELECT count(*) FROM dim_customer_m d WHERE d.sk_customer = f.sk_customer) AS members FROM fact f
    UNION ALL SELECT 'fact_sales', 'sk_brand',
        (SELECT count(*) FROM dim_brand_m d WHERE d.sk_brand = f.sk_brand) FROM fact f
    UNION ALL SELECT 'fact_sales', 'date',
        (SELECT count(*) FROM calendar d WHERE d.date = f.date) FROM fact f
    UNION ALL SELECT 'fact_sales', 'sk_material',
        (SELECT count(*) FROM dim_material_m d WHERE d.sk_material = f.sk_material) FROM fact f
    UNION ALL SELECT 'fact_sales', 'sk_goal',
        (SELECT count(*) FROM goal_dim d WHERE d.sk_goal = f.sk_goal) FROM fact f
    UNION ALL SELECT 'fact_sales_goal', 'sk_customer',
        (SELECT count(*) FROM dim_customer_m d WHERE d.sk_customer = a.sk_customer) FROM allocation_out a
    UNION ALL SELECT 'fact_sales_goal', 'sk_brand',
        (SELECT count(*) FROM dim_brand_m d WHERE d.sk_brand = a.sk_brand) FROM allocation_out a
)
SELECT fact_table, key_column, count(*) AS rows,
    count(*) FILTER (WHERE members = 0) AS orphan_rows,
    count(*) FILTER (WHERE members > 1) AS ambiguous_rows
FROM checks
GROUP BY 1, 2
