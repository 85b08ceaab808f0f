-- The main columns of the product dimension after two loads.
SELECT sk_product, product_id, product_uuid, price, effective_from, effective_to, is_active, load_no
FROM backfilled_product_versions
