-- Each payment with what came from its network address in the hour up to it.
SELECT payment_id, ip_address, payment_timestamp, count(*) OVER last_hour AS attempts_1h,
    count(*) FILTER (is_failed_payment) OVER last_hour AS failures_1h,
    coalesce(sum(order_amount) OVER last_hour, 0)::DECIMAL(20, 2) AS amount_1h
FROM latest_payments
WHERE payment_timestamp IS NOT NULL AND ip_address <> ''
WINDOW last_hour AS (PARTITION BY ip_address ORDER BY payment_timestamp RANGE INTERVAL 1 HOUR PRECEDING)
