-- The current orders without a successful payment.
SELECT order_id, o.customer_id, order_date, order_status, total_amount, count(payment_id) AS attempt_count,
    max(payment_timestamp) AS last_attempt_at
FROM latest_orders o LEFT JOIN latest_payments USING (order_id)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (is_successful_payment) = 0
