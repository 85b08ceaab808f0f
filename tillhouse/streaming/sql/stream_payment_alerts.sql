-- The orders for which two payments have ever succeeded or four have ever failed.
SELECT order_id, alert_name, count(*) AS payment_count, list(first_seen ORDER BY first_seen)[needed] AS reached_at
FROM (SELECT order_id, payment_status, payment_id, min(created_at) AS first_seen FROM payment_records GROUP BY ALL)
JOIN (VALUES ('success', 'multiple_successes', 2), ('failed', 'many_failures', 4))
    alerts(payment_status, alert_name, needed) USING (payment_status)
WHERE order_id IS NOT NULL
GROUP BY order_id, alert_name, needed
HAVING count(*) >= needed
