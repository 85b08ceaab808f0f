-- The sets of two to four products that at least five baskets contain.
WITH RECURSIVE found AS (
    SELECT order_id, [product_id] AS products FROM basket_products
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM found JOIN basket_products USING (order_id)
    WHERE len(products) < 4 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS basket_count
FROM found
WHERE len(products) > 1
GROUP BY products
