-- The latest cleaned record of each product.
SELECT * FROM product_records
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, product_uuid DESC) = 1
