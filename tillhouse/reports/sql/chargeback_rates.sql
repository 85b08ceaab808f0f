-- Chargebacks among successful payments by method, gateway and risk level.
SELECT payment_method, payment_gateway, fraud_risk_level, count(*) AS payment_count,
    count(*) FILTER (has_chargeback) AS chargeback_count, chargeback_count / payment_count AS chargeback_rate,
    coalesce(sum(chargeback_amount) FILTER (has_chargeback), 0)::DECIMAL(20, 2) AS chargeback_total,
    avg(chargeback_time_days) FILTER (has_chargeback) AS mean_days_to_chargeback
FROM latest_payments
WHERE payment_status = 'success'
GROUP BY 1, 2, 3
