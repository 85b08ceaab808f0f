-- The main columns of the payment fact after two loads.
SELECT payment_id, load_no, payment_uuid, order_id, customer_id, sk_customer, payment_status, device_type,
    order_amount, chargeback_amount, created_at, payment_year, payment_month
FROM backfilled_payment_fact
