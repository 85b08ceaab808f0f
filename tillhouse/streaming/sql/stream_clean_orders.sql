-- Every distinct order record, and whether it breaks a rule.
SELECT order_uuid, order_id, customer_id, order_date, order_status, total_amount, item_count, created_at,
    order_uuid IN (SELECT order_uuid FROM quality_orders) AS quarantined
FROM order_records
