-- The item fact after a first load.
SELECT f.*, v.sk_product
FROM latest_lines f
JOIN product_versions v ON f.product_id = v.product_id
    AND v.effective_from <= f.created_at AND f.created_at < coalesce(v.effective_to, 'infinity')
