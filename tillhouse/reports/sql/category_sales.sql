-- Sales by each product's category when it was sold.
SELECT v.category, v.subcategory, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS total_quantity, sum(line_total)::DECIMAL(20, 2) AS total_revenue
FROM item_fact i JOIN product_versions v ON i.sk_product = v.sk_product
WHERE order_id IN (SELECT order_id FROM order_fact)
GROUP BY ALL
