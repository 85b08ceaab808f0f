-- The product history by update time after two loads.
WITH dated AS (
    SELECT *, if(landed_at < DATE '2024-07-01', 1, 2) AS load_no FROM product_records WHERE last_updated IS NOT NULL
)
SELECT product_uuid, product_id, category, price, last_updated AS valid_from,
    lead(last_updated) OVER (PARTITION BY product_id ORDER BY last_updated, created_at, product_uuid) AS valid_to,
    valid_to IS NULL AS is_current, load_no
FROM dated
WHERE load_no = 1 OR last_updated > (SELECT coalesce(max(last_updated), '-infinity') FROM dated WHERE load_no = 1)
