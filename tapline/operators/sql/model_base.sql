-- Typed sales: parsed sale day, integer packaging, year and 8-digit postal key.
typed_sales AS (
    SELECT s.*,
        CASE
            WHEN regexp_full_match(doc_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(doc_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(doc_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(doc_date, '%d/%m/%Y') AS DATE)
        END AS sale_date,
        CASE WHEN regexp_full_match(trim(material_packaging), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(material_packaging) AS INTEGER) END AS packaging_int,
        CASE
            WHEN length(regexp_replace(postal_code, '[^0-9]', '', 'g')) = 8
                THEN regexp_replace(postal_code, '[^0-9]', '', 'g')
            WHEN length(regexp_replace(postal_code, '[^0-9]', '', 'g')) = 7
                THEN '0' || regexp_replace(postal_code, '[^0-9]', '', 'g')
        END AS postal_key
    FROM sales_rows s
),
-- Valid goal rows, typed and distinct, with their hash key.
goal_members AS (
    SELECT brand_desc, goal_exact, CAST(goal_exact AS DOUBLE) AS goal, year,
        CAST(('0x' || substr(md5(concat_ws('|',
            CASE WHEN brand_desc IS NULL THEN '~' ELSE length(brand_desc) || ':' || brand_desc END,
            length(CAST(year AS VARCHAR)) || ':' || CAST(year AS VARCHAR))), 1, 15)) AS BIGINT) AS sk_goal
    FROM (
        SELECT DISTINCT brand_desc,
            CAST(trim(goal) AS DECIMAL(38,10)) AS goal_exact,
            CAST(trim(year) AS INTEGER) AS year
        FROM brand_goals
        WHERE regexp_full_match(trim(goal), '[+-]?[0-9]+(\.[0-9]+)?')
          AND regexp_full_match(trim(year), '[0-9]{4}')
    )
),
-- Latest reply per requested key, decoded.
latest_reply AS (
    SELECT postal_key, status, body
    FROM postal_responses
    QUALIFY row_number() OVER (PARTITION BY postal_key ORDER BY requested_at DESC) = 1
),
decoded_reply AS (
    SELECT postal_key,
        CASE
            WHEN status IS NULL THEN 'failed'
            WHEN status <> 200 THEN 'http_error'
            WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'bad_body'
            WHEN coalesce(lower(json_extract_string(body, '$.erro')) = 'true', false) THEN 'not_found'
            ELSE 'ok'
        END AS lookup_status,
        body
    FROM latest_reply
),
postal_lookup AS (
    SELECT k.postal_key,
        CASE WHEN r.lookup_status = 'ok' THEN json_extract_string(r.body, '$.localidade') END AS city,
        CASE WHEN r.lookup_status = 'ok' THEN json_extract_string(r.body, '$.uf') END AS state,
        coalesce(r.lookup_status, 'missing') AS lookup_status
    FROM (SELECT DISTINCT postal_key FROM typed_sales WHERE postal_key IS NOT NULL) k
    LEFT JOIN decoded_reply r ON r.postal_key = k.postal_key
),
flat AS (
    SELECT t.source_file, t.row_num, t.customer_id, t.postal_code, t.doc_date, t.material_id,
        t.b2b_status, t.material_packaging, t.material_type, t.brand_id, t.brand_desc, t.amount,
        t.loaded_at, t.sale_date, t.packaging_int, CAST(year(t.sale_date) AS INTEGER) AS year,
        g.goal, g.sk_goal, t.postal_key, p.city, p.state
    FROM typed_sales t
    LEFT JOIN goal_members g ON g.brand_desc = t.brand_desc AND g.year = year(t.sale_date)
    LEFT JOIN postal_lookup p ON p.postal_key = t.postal_key
),
-- Why a sales row cannot enter the fact (NULL when it can); needs no goals.
typed_reasoned AS (
    SELECT *,
        CASE
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN brand_id IS NULL THEN 'null_brand'
            WHEN material_id IS NULL THEN 'null_material'
            WHEN sale_date IS NULL THEN 'bad_date'
            WHEN sale_date < DATE '2018-01-01' OR sale_date > DATE '2030-12-31' THEN 'outside_calendar'
        END AS reason
    FROM typed_sales
),
flat_reasoned AS (
    SELECT *,
        CASE
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN brand_id IS NULL THEN 'null_brand'
            WHEN material_id IS NULL THEN 'null_material'
            WHEN sale_date IS NULL THEN 'bad_date'
            WHEN sale_date < DATE '2018-01-01' OR sale_date > DATE '2030-12-31' THEN 'outside_calendar'
        END AS reason
    FROM flat
),
-- Fact rows with member keys: 60 bits of MD5 over length-prefixed attributes.
fact_rows AS (
    SELECT
        CAST(('0x' || substr(md5(concat_ws('|',
            length(CAST(customer_id AS VARCHAR)) || ':' || CAST(customer_id AS VARCHAR),
            CASE WHEN postal_key IS NULL THEN '~' ELSE length(postal_key) || ':' || postal_key END)), 1, 15)) AS BIGINT)
            AS sk_customer,
        CAST(('0x' || substr(md5(concat_ws('|',
            length(CAST(brand_id AS VARCHAR)) || ':' || CAST(brand_id AS VARCHAR),
            length(coalesce(brand_desc, 'N/A')) || ':' || coalesce(brand_desc, 'N/A'))), 1, 15)) AS BIGINT)
            AS sk_brand,
        sale_date AS date,
        CAST(('0x' || substr(md5(concat_ws('|',
            length(CAST(material_id AS VARCHAR)) || ':' || CAST(material_id AS VARCHAR),
            CASE WHEN b2b_status IS NULL THEN '~' ELSE length(CAST(b2b_status AS VARCHAR)) || ':' || CAST(b2b_status AS VARCHAR) END,
            length(coalesce(material_packaging, 'N/A')) || ':' || coalesce(material_packaging, 'N/A'),
            length(coalesce(material_type, 'N/A')) || ':' || coalesce(material_type, 'N/A'))), 1, 15)) AS BIGINT)
            AS sk_material,
        coalesce(sk_goal, -1) AS sk_goal,
        customer_id, brand_id, brand_desc, material_id, b2b_status, material_packaging, material_type,
        postal_key, amount
    FROM flat_reasoned
    WHERE reason IS NULL
),
fact AS (
    SELECT sk_customer, sk_brand, date, sk_material, sk_goal, sum(amount) AS amount
    FROM fact_rows
    GROUP BY ALL
),
-- Dimension members with their hash keys.
dim_customer_m AS (
    SELECT DISTINCT customer_id, postal_key AS zip_code,
        CAST(('0x' || substr(md5(concat_ws('|',
            length(CAST(customer_id AS VARCHAR)) || ':' || CAST(customer_id AS VARCHAR),
            CASE WHEN postal_key IS NULL THEN '~' ELSE length(postal_key) || ':' || postal_key END)), 1, 15)) AS BIGINT)
            AS sk_customer
    FROM typed_sales
    WHERE customer_id IS NOT NULL
),
dim_brand_m AS (
    SELECT DISTINCT brand_id, coalesce(brand_desc, 'N/A') AS brand_desc,
        CAST(('0x' || substr(md5(concat_ws('|',
            length(CAST(brand_id AS VARCHAR)) || ':' || CAST(brand_id AS VARCHAR),
            length(coalesce(brand_desc, 'N/A')) || ':' || coalesce(brand_desc, 'N/A'))), 1, 15)) AS BIGINT) AS sk_brand
    FROM sales_rows
    WHERE brand_id IS NOT NULL
),
dim_material_m AS (
    SELECT DISTINCT material_id, b2b_status,
        coalesce(material_packaging, 'N/A') AS material_packaging,
        coalesce(material_type, 'N/A') AS material_type,
        CAST(('0x' || substr(md5(concat_ws('|',
            length(CAST(material_id AS VARCHAR)) || ':' || CAST(material_id AS VARCHAR),
            CASE WHEN b2b_status IS NULL THEN '~' ELSE length(CAST(b2b_status AS VARCHAR)) || ':' || CAST(b2b_status AS VARCHAR) END,
            length(coalesce(material_packaging, 'N/A')) || ':' || coalesce(material_packaging, 'N/A'),
            length(coalesce(material_type, 'N/A')) || ':' || coalesce(material_type, 'N/A'))), 1, 15)) AS BIGINT)
            AS sk_material
    FROM sales_rows
    WHERE material_id IS NOT NULL
),
dim_address_m AS (
    SELECT DISTINCT zip_code, city, state,
        CAST(('0x' || substr(md5(concat_ws('|',
            length(zip_code) || ':' || zip_code, length(city) || ':' || city, length(state) || ':' || state)), 1, 15)) AS BIGINT)
            AS sk_address
    FROM (
        SELECT coalesce(postal_key, 'N/A') AS zip_code, coalesce(city, 'N/A') AS city, coalesce(state, 'N/A') AS state
        FROM flat
    )
),
allocation AS (
    SELECT c.sk_customer, c.sk_brand, c.year, c.customer_amount, b.brand_amount, g.goal, g.goal_exact,
        CASE WHEN b.brand_amount <> 0
            THEN round(CAST(CAST(c.customer_amount AS DOUBLE) / CAST(b.brand_amount AS DOUBLE) AS DECIMAL(38,12)), 6) END
            AS share
    FROM (
        SELECT sk_customer, sk_brand, CAST(year(date) AS INTEGER) AS year, sk_goal, sum(amount) AS customer_amount
        FROM fact WHERE sk_goal <> -1 GROUP BY ALL
    ) c
    JOIN (
        SELECT sk_brand, CAST(year(date) AS INTEGER) AS year, sum(amount) AS brand_amount
        FROM fact WHERE sk_goal <> -1 GROUP BY ALL
    ) b USING (sk_brand, year)
    JOIN goal_members g ON g.sk_goal = c.sk_goal
),
allocation_out AS (
    SELECT sk_customer, sk_brand, year,
        CAST(customer_amount AS DOUBLE) AS customer_amount,
        CAST(brand_amount AS DOUBLE) AS brand_amount,
        CAST(share AS DOUBLE) AS share,
        goal,
        round(CAST(share AS DECIMAL(18,6)) * CAST(goal_exact AS DECIMAL(18,6)), 2) AS allocated_exact
    FROM allocation
),
