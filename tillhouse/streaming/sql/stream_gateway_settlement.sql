-- Daily totals of the currently successful payments per gateway and currency.
SELECT payment_date, payment_gateway, currency_code, count(*) AS payment_count,
    coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS gross_amount,
    coalesce(sum(transaction_fee), 0)::DECIMAL(20, 2) AS fee_amount,
    coalesce(sum(chargeback_amount), 0)::DECIMAL(20, 2) AS chargeback_amount,
    (gross_amount - fee_amount - coalesce(sum(chargeback_amount), 0))::DECIMAL(20, 2) AS payout_amount
FROM latest_payments
WHERE payment_status = 'success' AND payment_date IS NOT NULL
GROUP BY 1, 2, 3
