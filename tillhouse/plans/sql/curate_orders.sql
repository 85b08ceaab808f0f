-- The main columns of the order fact after a first load.
SELECT order_id, order_uuid, customer_id, sk_customer, order_date, order_status, payment_status, shipping_method,
    subtotal, total_amount, created_at, order_year, order_month
FROM order_fact
