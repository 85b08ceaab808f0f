-- Each product record with every rule that it breaks.
SELECT DISTINCT product_uuid, rule_name, product_id
FROM (
    SELECT *, unnest([
        CASE WHEN coalesce(product_id, 0) = 0 THEN 'missing_product_id' END,
        CASE WHEN coalesce(product_name, '') = '' THEN 'missing_product_name' END,
        CASE WHEN coalesce(category, '') = '' THEN 'missing_category' END,
        CASE WHEN coalesce(price, 0) = 0 OR NOT isfinite(price) THEN 'missing_price' END,
        CASE WHEN coalesce(inventory_level, 0) = 0 THEN 'missing_inventory_level' END,
        CASE WHEN isfinite(price) AND price < 0.01 THEN 'price_too_low' END,
        CASE WHEN inventory_level < 0 THEN 'negative_inventory' END,
        CASE WHEN product_id NOT BETWEEN 1 AND 999999999 THEN 'id_out_of_range' END
    ]) AS rule_name
    FROM raw_products
)
WHERE rule_name IS NOT NULL
