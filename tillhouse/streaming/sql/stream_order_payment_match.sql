-- When each order was first placed and first paid.
WITH placed AS (SELECT order_id, min(created_at) AS placed_at FROM order_records GROUP BY order_id),
paid AS (
    SELECT order_id, created_at AS paid_at, payment_id FROM payment_records WHERE payment_status = 'success'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at, payment_id) = 1
)
SELECT *, date_diff('second', placed_at, paid_at) AS seconds_to_pay,
    CASE WHEN paid_at IS NULL THEN 'unpaid' WHEN seconds_to_pay <= 72 * 3600 THEN 'paid' ELSE 'paid_late' END AS outcome
FROM placed LEFT JOIN paid USING (order_id)
