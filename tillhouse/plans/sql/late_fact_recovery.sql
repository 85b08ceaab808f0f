-- The three facts after two loads, and the latest records that they lack and that have a version in force.
WITH newest_orders AS (
    SELECT * FROM merged_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, order_uuid DESC) = 1
),
newest_payments AS (
    SELECT * FROM merged_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY created_at DESC, payment_uuid DESC) = 1
),
customer_keys AS (
    SELECT customer_id, created_at, arg_max(sk_customer, customer_uuid) AS sk
    FROM backfilled_customer_versions GROUP BY ALL
),
product_keys AS (
    SELECT product_id, created_at, arg_max(sk_product, product_uuid) AS sk FROM backfilled_product_versions GROUP BY ALL
)
SELECT * FROM (
    SELECT 'fact_orders', order_id, created_at, 0, sk_customer, total_amount, order_year, order_month, FALSE
    FROM backfilled_order_fact
    UNION ALL
    SELECT 'fact_orders', order_id, created_at, 0, sk, total_amount, order_year, order_month, TRUE
    FROM (SELECT * FROM newest_orders ANTI JOIN backfilled_order_fact USING (order_id, created_at))
    ASOF JOIN customer_keys USING (customer_id, created_at)
    UNION ALL
    SELECT 'fact_order_items', order_id, created_at, line_no, sk_product, line_total, order_year, order_month, FALSE
    FROM backfilled_item_fact
    UNION ALL
    SELECT 'fact_order_items', order_id, created_at, line_no, sk, line_total, order_year, order_month, TRUE
    FROM (
        SELECT * FROM record_lines SEMI JOIN newest_orders USING (order_uuid)
        ANTI JOIN backfilled_item_fact USING (order_id, product_id, created_at)
    )
    ASOF JOIN product_keys USING (product_id, created_at)
    UNION ALL
    SELECT 'fact_payments', payment_id, created_at, 0, sk_customer, order_amount, payment_year, payment_month, FALSE
    FROM backfilled_payment_fact
    UNION ALL
    SELECT 'fact_payments', payment_id, created_at, 0, sk, order_amount, payment_year, payment_month, TRUE
    FROM (SELECT * FROM newest_payments ANTI JOIN backfilled_payment_fact USING (payment_id, created_at))
    ASOF JOIN customer_keys USING (customer_id, created_at)
) facts(table_name, record_id, created_at, line_no, surrogate_key, amount, partition_year, partition_month, recovered)
