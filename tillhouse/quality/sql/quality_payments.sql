-- Each payment record with every rule that it breaks.
SELECT DISTINCT payment_uuid, rule_name, payment_id
FROM (
    SELECT *, unnest([
        CASE WHEN coalesce(payment_id, 0) = 0 THEN 'missing_payment_id' END,
        CASE WHEN coalesce(order_id, 0) = 0 THEN 'missing_order_id' END,
        CASE WHEN coalesce(payment_method, '') = '' THEN 'missing_payment_method' END,
        CASE WHEN coalesce(payment_status, '') = '' THEN 'missing_payment_status' END,
        CASE WHEN coalesce(order_amount, 0) = 0 OR NOT isfinite(order_amount) THEN 'missing_order_amount' END,
        CASE WHEN isfinite(order_amount) AND order_amount <= 0 THEN 'amount_not_positive' END,
        CASE WHEN payment_id NOT BETWEEN 1 AND 999999999 THEN 'id_out_of_range' END
    ]) AS rule_name
    FROM raw_payments
)
WHERE rule_name IS NOT NULL
