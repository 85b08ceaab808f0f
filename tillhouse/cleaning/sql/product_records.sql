-- Every distinct product record, cleaned as of 2025-01-01. Quotients are rounded in whole numbers to stay exact.
WITH typed AS (
    SELECT product_id, product_uuid, landed_at, sku, inventory_level, is_active, is_discontinued,
        array_to_string(
            [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(COLUMNS('^(.*_name|brand)$'), ' '), ' ')], ' '
        ) AS '\0',
        lower(trim(COLUMNS('^(category|subcategory|color|material)$'), ' ')) AS '\0',
        try_cast(COLUMNS('^(price|cost_price)$')::VARCHAR AS DECIMAL(10, 2)) AS '\0',
        try_strptime(
            regexp_extract(COLUMNS('^(created_at|last_updated)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S'
        ) AS '\0',
        upper(trim(supplier_country, ' ')) AS supplier_country,
        trim(description, ' ') AS description,
        CASE WHEN review_count < 0 THEN 0 ELSE review_count END AS review_count,
        try_cast(total_value::VARCHAR AS DECIMAL(20, 2)) AS total_value,
        try_cast(margin::VARCHAR AS DECIMAL(8, 4)) AS given_margin,
        try_cast(weight::VARCHAR AS DECIMAL(8, 3)) AS kilos,
        try_cast(product_rating::VARCHAR AS DECIMAL(10, 2)) AS stars,
        [
            try_cast(regexp_extract(trim(piece, ' '), '^[+-]?\d*\.?\d*$') AS DECIMAL(8, 2))
            FOR piece IN string_split(dimensions, 'x')
        ] AS sides
    FROM (SELECT DISTINCT * FROM raw_products)
),
measured AS (
    SELECT *,
        try_cast(price - cost_price AS DECIMAL(10, 2)) AS profit_per_unit,
        sides[1] AS length_cm, sides[2] AS width_cm, sides[3] AS height_cm
    FROM typed
)
SELECT *,
    concat_ws(' > ', category, subcategory) AS full_category,
    try_cast(profit_per_unit::DECIMAL(38, 2) * inventory_level AS DECIMAL(14, 2)) AS total_profit_potential,
    CASE WHEN given_margin <= 0 OR given_margin > 1
        THEN ((abs(profit_per_unit) * 20000 + abs(price) * 100)::BIGINT // nullif(abs(price) * 200, 0)::BIGINT)
            * sign(profit_per_unit) * sign(price) * 0.01
        ELSE round(given_margin, 2)
    END::DECIMAL(14, 2) AS margin,
    CASE WHEN price < 25 THEN 'budget' WHEN price < 100 THEN 'mid-range' WHEN price < 500 THEN 'premium'
        ELSE 'luxury' END AS price_category,
    CASE WHEN kilos < 1 THEN 'light' WHEN kilos < 5 THEN 'medium' WHEN kilos < 15 THEN 'heavy'
        ELSE 'very_heavy' END AS weight_category,
    CASE WHEN kilos >= 0 THEN round(kilos, 2)::DECIMAL(8, 2) END AS weight,
    CASE WHEN stars BETWEEN 0 AND 5 THEN round(stars, 1)::DECIMAL(3, 1) END AS product_rating,
    try_cast(round(length_cm::DECIMAL(38, 2) * width_cm * height_cm, 2) AS DECIMAL(12, 3)) AS volume_cm3,
    try_cast(
        ((abs(length_cm) * 20000 + abs(height_cm) * 100)::BIGINT // nullif(abs(height_cm) * 200, 0)::BIGINT)
            * sign(length_cm) * sign(height_cm) * 0.01 AS DECIMAL(8, 4)
    ) AS dimensions_ratio,
    (DATE '2025-01-01' - created_at::DATE)::INT AS product_age_days,
    (DATE '2025-01-01' - last_updated::DATE)::INT AS days_since_update,
    (sides IS NULL OR len(sides) <> 3 OR length_cm <= 0 OR width_cm <= 0 OR height_cm <= 0) IS TRUE
        AS invalid_dimensions_flag,
    (product_rating < 2.5) IS TRUE AS low_rating_flag,
    (inventory_level < 10) IS TRUE AS low_stock_flag,
    (days_since_update > 180) IS TRUE AS old_product_flag,
    (is_discontinued AND is_active) IS TRUE AS status_inconsistency_flag,
    year(created_at)::INT AS creation_year,
    month(created_at)::INT AS creation_month
FROM measured
