WITH lines AS (
    SELECT DISTINCT source_file, row_num, material_id, brand_id, packaging_int,
        nullif(nullif(lower(trim(material_type)), ''), 'n/a') AS kind
    FROM typed_sales WHERE material_id IS NOT NULL
),
kinds AS (
    SELECT material_id, kind FROM lines WHERE kind IS NOT NULL GROUP BY material_id, kind
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY count(*) DESC, kind) = 1
),
packs AS (
    SELECT material_id, packaging_int FROM lines WHERE packaging_int IS NOT NULL GROUP BY material_id, packaging_int
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY count(*) DESC, packaging_int) = 1
),
brands AS (
    SELECT material_id, brand_id FROM lines WHERE brand_id IS NOT NULL GROUP BY material_id, brand_id
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY count(*) DESC, brand_id) = 1
)
SELECT material_id, kind AS material_type, packaging_int AS units_per_pack, brand_id
FROM (SELECT DISTINCT material_id FROM lines)
LEFT JOIN kinds USING (material_id) LEFT JOIN packs USING (material_id) LEFT JOIN brands USING (material_id)
