-- The current payments of each order, numbered by id.
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_id) AS attempt_no
FROM latest_payments
WHERE order_id IS NOT NULL
