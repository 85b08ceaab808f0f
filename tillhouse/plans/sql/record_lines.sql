-- One row per item of every order record.
SELECT * EXCLUDE (item), item.*
FROM (
    SELECT order_id, order_uuid, customer_id, order_status, created_at, order_date, order_year, order_month,
        generate_subscripts(order_items, 1)::INT AS line_no, unnest(order_items) AS item
    FROM order_records
)
