-- Each order line with every way in which it contradicts the product version in force.
SELECT order_id, line_no,
    unnest([
        CASE WHEN abs(unit_price - price) > 0.01 THEN 'other_price' END,
        CASE WHEN NOT source_is_active THEN 'not_on_sale' END,
        CASE WHEN inventory_level <= 0 THEN 'out_of_stock' END
    ].list_distinct()) AS rule_name,
    product_id, unit_price, price AS catalog_price
FROM item_fact JOIN product_versions USING (sk_product, product_id)
