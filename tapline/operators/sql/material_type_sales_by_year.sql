WITH per_type AS (
    SELECT m.material_type, CAST(year(f.date) AS INTEGER) AS year, sum(f.amount) AS amount
    FROM fact f JOIN dim_material_m m ON m.sk_material = f.sk_material
    GROUP BY 1, 2
)
SELECT material_type, year, CAST(amount AS DOUBLE) AS amount,
    CASE WHEN sum(amount) OVER (PARTITION BY year) <> 0
        THEN CAST(round(CAST(CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY year) AS DOUBLE)
            AS DECIMAL(38,10)), 4) AS DOUBLE)
    END AS share
FROM per_type
