-- The sales: current orders that are completed and dated.
SELECT * FROM latest_orders WHERE order_status = 'completed' AND order_date IS NOT NULL
