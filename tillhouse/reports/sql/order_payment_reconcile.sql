-- What each order charged against what was collected for it.
SELECT order_id, total_amount, count(payment_id) AS success_count,
    coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS paid_amount,
    coalesce(sum(chargeback_amount), 0)::DECIMAL(20, 2) AS charged_back,
    (total_amount - paid_amount)::DECIMAL(20, 2) AS balance,
    CASE WHEN order_uuid IS NULL THEN 'no_order' WHEN success_count = 0 THEN 'unpaid'
        WHEN total_amount IS NULL THEN 'unknown_total' WHEN balance > 0 THEN 'underpaid'
        WHEN balance < 0 THEN 'overpaid' ELSE 'settled' END AS outcome
FROM latest_orders
FULL JOIN (SELECT * FROM latest_payments WHERE payment_status = 'success' AND order_id IS NOT NULL) USING (order_id)
GROUP BY order_id, order_uuid, total_amount
