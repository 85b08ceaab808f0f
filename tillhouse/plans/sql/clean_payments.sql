-- The main columns of the clean payment table.
SELECT payment_uuid, payment_id, order_id, customer_id, payment_method, payment_status, payment_gateway,
    customer_segment, chargeback_reason, currency_code, payment_reference, payment_date, chargeback_date,
    payment_timestamp, order_amount, transaction_fee, net_amount, chargeback_amount, transaction_fee_rate,
    fraud_score, fraud_risk_level, chargeback_time_days, created_at, updated_at, payment_year, payment_month
FROM payment_records
