-- Each payment's latest record, with its customer key if it has one.
SELECT payment_id, payment_uuid, customer_id, sk_customer, payment_status, device_type, order_amount,
    chargeback_amount, created_at
FROM latest_payments LEFT JOIN (SELECT payment_id, sk_customer FROM payment_fact) USING (payment_id)
