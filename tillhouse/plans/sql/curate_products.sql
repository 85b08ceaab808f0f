-- The main columns of the product dimension after a first load.
SELECT sk_product, product_id, product_uuid, product_name, category, subcategory, price, cost_price, effective_from,
    effective_to, is_active, source_is_active, creation_year, creation_month
FROM product_versions
