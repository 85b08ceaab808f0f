-- The distinct products of each current order.
SELECT DISTINCT order_id, product_id FROM latest_lines WHERE product_id IS NOT NULL
