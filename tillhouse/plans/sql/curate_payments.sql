-- The main columns of the payment fact after a first load.
SELECT payment_id, payment_uuid, order_id, customer_id, sk_customer, payment_method, payment_status,
    fraud_risk_level, order_amount, net_amount, chargeback_amount, browser, device_type, ip_address, user_agent,
    payment_timestamp, payment_hour, payment_day_of_week, created_at, payment_year, payment_month
FROM payment_fact
