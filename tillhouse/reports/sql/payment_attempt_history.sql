-- Each order's sequence of payment attempts.
SELECT order_id, count(*) AS attempt_count, count(*) FILTER (is_successful_payment) AS success_count,
    count(*) FILTER (is_failed_payment) AS failed_count, count(*) FILTER (is_pending_payment) AS pending_count,
    string_agg(coalesce(nullif(payment_status, ''), 'unknown'), '>' ORDER BY attempt_no) AS status_history,
    min(attempt_no) FILTER (is_successful_payment) AS first_success_attempt
FROM payment_attempts
GROUP BY order_id
