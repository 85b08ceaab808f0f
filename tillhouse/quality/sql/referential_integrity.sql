-- The links from current orders, lines and payments that lead nowhere.
WITH links(link_name, source_id, line_no, target_id, entity, created_at) AS (
    SELECT 'order_customer', order_id, 0, customer_id, 'customers', created_at FROM latest_orders UNION ALL
    SELECT 'payment_customer', payment_id, 0, customer_id, 'customers', created_at FROM latest_payments UNION ALL
    SELECT 'item_product', order_id, line_no, product_id, 'products', created_at FROM latest_lines UNION ALL
    SELECT 'payment_order', payment_id, 0, order_id, 'orders', NULL FROM latest_payments
),
targets AS (SELECT entity, record_id AS target_id, min(created_at)::TIMESTAMP AS since FROM raw_identities GROUP BY ALL)
SELECT link_name, source_id, line_no, target_id,
    CASE WHEN target_id IS NULL THEN 'null_key' WHEN since IS NULL THEN 'unknown_key'
        WHEN since > created_at THEN 'before_first_version' END AS reason
FROM links LEFT JOIN targets USING (entity, target_id)
WHERE reason IS NOT NULL
