-- The control totals of all nine tables after one run.
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS id_count, sum(sk)::BIGINT AS sk_sum,
    sum(amount)::DECIMAL(22, 2) AS amount_sum, max(created_at) AS last_created_at
FROM unnest([
    'clean_customers', 'clean_products', 'clean_orders', 'clean_payments', 'dim_customers', 'dim_products',
    'fact_orders', 'fact_order_items', 'fact_payments'
]) names(table_name)
LEFT JOIN (
    SELECT 'clean_customers', customer_id, NULL, total_spent, created_at FROM customer_records UNION ALL
    SELECT 'clean_products', product_id, NULL, price, created_at FROM product_records UNION ALL
    SELECT 'clean_orders', order_id, NULL, total_amount, created_at FROM order_records UNION ALL
    SELECT 'clean_payments', payment_id, NULL, order_amount, created_at FROM payment_records UNION ALL
    SELECT 'dim_customers', customer_id, sk_customer, total_spent, created_at FROM customer_versions
    UNION ALL
    SELECT 'dim_products', product_id, sk_product, price, created_at FROM product_versions UNION ALL
    SELECT 'fact_orders', order_id, sk_customer, total_amount, created_at FROM order_fact UNION ALL
    SELECT 'fact_order_items', order_id, sk_product, line_total, created_at FROM item_fact UNION ALL
    SELECT 'fact_payments', payment_id, sk_customer, order_amount, created_at FROM payment_fact
) stored(table_name, id, sk, amount, created_at) USING (table_name)
GROUP BY table_name
