-- The product dimension after a first load.
SELECT * RENAME (is_active AS source_is_active),
    row_number() OVER (ORDER BY product_id, created_at, product_uuid) AS sk_product,
    created_at AS effective_from,
    lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at, product_uuid) AS effective_to,
    effective_to IS NULL AS is_active
FROM product_records
