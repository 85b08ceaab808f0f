-- Every record of the four clean tables after two runs.
SELECT 'customers' AS entity, customer_uuid AS record_uuid, customer_id AS record_id, created_at, run_no AS load_no,
    creation_year AS partition_year, creation_month AS partition_month
FROM merged_customers
UNION ALL
SELECT 'products', product_uuid, product_id, created_at, run_no, creation_year, creation_month FROM merged_products
UNION ALL
SELECT 'orders', order_uuid, order_id, created_at, run_no, order_year, order_month FROM merged_orders
UNION ALL
SELECT 'payments', payment_uuid, payment_id, created_at, run_no, payment_year, payment_month FROM merged_payments
