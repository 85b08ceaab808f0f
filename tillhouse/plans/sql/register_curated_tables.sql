-- The rows in each partition of the five curated tables.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'customers', creation_year, creation_month FROM customer_versions UNION ALL
    SELECT 'products', creation_year, creation_month FROM product_versions UNION ALL
    SELECT 'orders', order_year, order_month FROM order_fact UNION ALL
    SELECT 'order_items', order_year, order_month FROM item_fact UNION ALL
    SELECT 'payments', payment_year, payment_month FROM payment_fact
) stored(table_name, partition_year, partition_month)
GROUP BY ALL
