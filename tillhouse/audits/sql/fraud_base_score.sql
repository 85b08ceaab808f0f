-- Each current payment's fraud score by the shop's rules.
SELECT payment_id, order_id,
    order_id IS NOT NULL AND payment_id > min(payment_id) OVER (PARTITION BY order_id) AS is_retry,
    (greatest(0,
        CASE WHEN payment_method = 'credit_card' THEN 0.15 WHEN payment_method = 'debit_card' THEN 0.10
            WHEN payment_method IN ('paypal', 'apple_pay', 'google_pay') THEN 0.05 ELSE 0 END
        + CASE customer_segment WHEN 'premium' THEN -0.05 WHEN 'occasional' THEN 0.05 ELSE 0 END
        + CASE WHEN order_amount > 1000 THEN 0.20 WHEN order_amount > 500 THEN 0.10 WHEN order_amount > 200 THEN 0.05
            ELSE 0 END
    ) + if(is_retry, 0.05, 0))::DECIMAL(10, 2) AS base_score,
    fraud_score,
    fraud_score < base_score - 0.05 OR fraud_score > base_score + 0.15 AS out_of_band
FROM latest_payments
