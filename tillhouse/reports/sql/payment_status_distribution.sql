-- The payment fact's rows by status.
SELECT payment_status, is_successful_payment, is_failed_payment, count(*) AS payment_count,
    count(*) / sum(count(*)) OVER () AS payment_share,
    (sum(count(*)) OVER (PARTITION BY is_successful_payment, is_failed_payment))::BIGINT AS flag_pair_count
FROM payment_fact
GROUP BY 1, 2, 3
