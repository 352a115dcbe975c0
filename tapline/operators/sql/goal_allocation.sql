SELECT sk_customer, sk_brand, year, customer_amount, brand_amount, share, goal,
    CAST(allocated_exact AS DOUBLE) AS allocated_goal
FROM allocation_out
