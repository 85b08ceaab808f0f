-- Each order's latest record, with the loads that inserted the order and wrote that record.
SELECT order_id, order_uuid, order_status, payment_status, total_amount, created_at, order_year, order_month,
    min(load_no) OVER (PARTITION BY order_id) AS first_load, load_no AS last_load
FROM (SELECT *, if(landed_at < DATE '2024-07-01', 1, 2) AS load_no FROM order_records)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, order_uuid DESC) = 1
