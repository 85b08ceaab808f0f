-- Each current payment's fee and net amount, recomputed from its method.
SELECT payment_id, payment_method, order_amount,
    CASE payment_method WHEN 'credit_card' THEN 0.029 WHEN 'debit_card' THEN 0.015 WHEN 'paypal' THEN 0.034
        WHEN 'apple_pay' THEN 0.026 WHEN 'google_pay' THEN 0.026 END::DECIMAL(6, 4) AS expected_rate,
    round(order_amount * expected_rate, 2)::DECIMAL(10, 2) AS expected_fee,
    round(order_amount - order_amount * expected_rate, 2)::DECIMAL(10, 2) AS expected_net,
    (transaction_fee - expected_fee)::DECIMAL(12, 2) AS fee_difference,
    CASE WHEN abs(fee_difference) > 0.01 OR abs(net_amount - expected_net) > 0.01 THEN 'mismatch'
        WHEN fee_difference IS NULL OR net_amount IS NULL THEN 'unknown' ELSE 'ok' END AS verdict
FROM latest_payments
