SELECT sk_customer, sk_brand, date, sk_material, sk_goal, CAST(amount AS DOUBLE) AS amount FROM fact
