-- Each payment with every way in which it contradicts its order.
SELECT payment_id,
    unnest([
        CASE WHEN p.customer_id <> o.customer_id THEN 'other_customer' END,
        CASE WHEN abs(order_amount - total_amount) > 0.01 THEN 'other_amount' END,
        CASE WHEN payment_date < order_date THEN 'before_order' END
    ].list_distinct()) AS rule_name,
    order_id, p.payment_status, order_amount, total_amount
FROM latest_payments p JOIN latest_orders o USING (order_id)
