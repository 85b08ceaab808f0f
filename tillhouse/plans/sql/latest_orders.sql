-- The latest cleaned record of each order.
SELECT * FROM order_records
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, order_uuid DESC) = 1
