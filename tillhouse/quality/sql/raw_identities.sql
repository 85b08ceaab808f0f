-- The identifying columns of every raw row of all four entities, copies included.
SELECT 'customers' AS entity, customer_uuid AS record_uuid, customer_id AS record_id, created_at, landed_at
FROM raw_customers
UNION ALL SELECT 'products', product_uuid, product_id, created_at, landed_at FROM raw_products
UNION ALL SELECT 'orders', order_uuid, order_id, created_at, landed_at FROM raw_orders
UNION ALL SELECT 'payments', payment_uuid, payment_id, created_at, landed_at FROM raw_payments
