WITH pairs AS (
    SELECT brand_id, brand_desc, count(*) AS lines
    FROM sales_rows
    WHERE brand_id IS NOT NULL AND brand_desc IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY brand_id) AS names_for_id,
        count(*) OVER (PARTITION BY brand_desc) AS ids_for_name
    FROM pairs
)
SELECT brand_id, brand_desc, names_for_id, ids_for_name, lines
FROM counted
WHERE names_for_id > 1 OR ids_for_name > 1
