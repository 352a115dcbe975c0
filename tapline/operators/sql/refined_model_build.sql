SELECT 'com.sales_flat' AS table_name, count(*) AS rows FROM flat
UNION ALL SELECT 'ref.dim_calendar', count(*) FROM range(DATE '2018-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
UNION ALL SELECT 'ref.dim_customer', count(*) FROM dim_customer_m
UNION ALL SELECT 'ref.dim_address', count(*) FROM dim_address_m
UNION ALL SELECT 'ref.dim_material', count(*) FROM dim_material_m
UNION ALL SELECT 'ref.dim_brand', count(*) FROM dim_brand_m
UNION ALL SELECT 'ref.dim_goal', count(*) + 1 FROM goal_members
UNION ALL SELECT 'ref.fact_sales', count(*) FROM fact
UNION ALL SELECT 'ref.fact_sales_rejects', count(*) FROM typed_reasoned WHERE reason IS NOT NULL
UNION ALL SELECT 'ref.fact_sales_agg', count(DISTINCT customer_id) FROM typed_sales
UNION ALL SELECT 'ref.fact_sales_goal', count(*) FROM allocation_out
