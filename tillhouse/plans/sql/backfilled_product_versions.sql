-- The product dimension after two loads.
WITH first_load AS (
    SELECT *, row_number() OVER (ORDER BY product_id, created_at, product_uuid) AS sk_product
    FROM merged_products WHERE run_no = 1
),
newer AS (
    SELECT * FROM merged_products WHERE created_at > (SELECT coalesce(max(created_at), '-infinity') FROM first_load)
),
closed AS (
    SELECT * EXCLUDE (sk_product) FROM first_load SEMI JOIN newer USING (product_id)
    QUALIFY sk_product = max(sk_product) OVER (PARTITION BY product_id)
),
second_load AS (
    SELECT *,
        (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY product_id, created_at, product_uuid)
    FROM (FROM closed UNION ALL FROM newer)
)
SELECT * EXCLUDE (is_active) RENAME (run_no AS load_no),
    created_at AS effective_from,
    lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at, product_uuid) AS effective_to,
    effective_to IS NULL AS is_active
FROM (FROM first_load UNION ALL FROM second_load WHERE run_no = 2)
