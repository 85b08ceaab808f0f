-- The order fact since 2023 with each customer's current name.
SELECT order_id, customer_id, first_name, last_name, order_date, total_amount, order_status
FROM order_fact JOIN customer_versions USING (customer_id)
WHERE is_active AND order_date >= DATE '2023-01-01'
