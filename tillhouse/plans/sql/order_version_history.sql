-- Every dated state of each order as a history by order date.
SELECT row_number() OVER (ORDER BY order_id, order_date, created_at, order_uuid) AS sk_order_id,
    order_id, order_uuid, order_status, total_amount, order_date AS effective_from,
    lead(order_date) OVER (PARTITION BY order_id ORDER BY order_date, created_at, order_uuid) AS effective_to,
    effective_to IS NULL AS is_latest, order_year, order_month
FROM order_records
WHERE order_date IS NOT NULL
