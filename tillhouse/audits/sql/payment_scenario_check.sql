-- The orders with more than one successful or more than three failed payments.
SELECT order_id, rule_name, severity, count(*) AS payment_count
FROM latest_payments
JOIN (VALUES ('success', 'multiple_successes', 'error', 1), ('failed', 'many_failures', 'warning', 3))
    limits(payment_status, rule_name, severity, allowed) USING (payment_status)
WHERE order_id IS NOT NULL
GROUP BY order_id, rule_name, severity, allowed
HAVING count(*) > allowed
