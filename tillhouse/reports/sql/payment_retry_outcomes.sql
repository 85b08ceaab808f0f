-- The success rate of each attempt number per payment method.
SELECT attempt_no, payment_method, count(*) AS payment_count, count(*) FILTER (is_successful_payment) AS success_count,
    success_count / payment_count AS success_rate
FROM payment_attempts
GROUP BY 1, 2
