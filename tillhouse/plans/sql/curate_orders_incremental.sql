-- The main columns of the order fact after two loads.
SELECT order_id, load_no, order_uuid, customer_id, sk_customer, order_status, total_amount, created_at, order_year,
    order_month
FROM backfilled_order_fact
