-- What the rows of the six tables with personal details still reveal.
WITH closed AS (SELECT customer_id FROM latest_customers WHERE NOT is_active AND inactive_customer),
details(record_uuid, customer_id, personal_values, contact, amount, entity) AS (
    SELECT customer_uuid, customer_id,
        list_count([
            first_name, last_name, name, email, uploaded.phone, phone_clean, date_of_birth::VARCHAR, address,
            uploaded.postal_code, full_address, row_hash
        ]),
        email, total_spent, 'customers'
    FROM customer_records
    JOIN (SELECT DISTINCT customer_uuid, phone, postal_code FROM raw_customers) uploaded USING (customer_uuid)
    UNION ALL
    SELECT order_uuid, customer_id, list_count([uploaded.delivery_address, uploaded.delivery_postal_code]),
        uploaded.delivery_address, total_amount, 'orders'
    FROM order_records
    JOIN (SELECT DISTINCT order_uuid, delivery_address, delivery_postal_code FROM raw_orders) uploaded
        USING (order_uuid)
    UNION ALL
    SELECT payment_uuid, customer_id, list_count([ip_address, user_agent]), ip_address, order_amount, 'payments'
    FROM payment_records
),
stored(table_name, entity, record_uuid, sk_customer) AS (
    SELECT 'clean_' || entity, entity, record_uuid, NULL FROM details
    UNION ALL SELECT 'dim_customers', 'customers', customer_uuid, sk_customer FROM customer_versions
    UNION ALL SELECT 'fact_orders', 'orders', order_uuid, sk_customer FROM order_fact
    UNION ALL SELECT 'fact_payments', 'payments', payment_uuid, sk_customer FROM payment_fact
)
SELECT table_name, record_uuid, details.customer_id, closed.customer_id IS NOT NULL AS erased,
    if(erased, 0, personal_values)::INT AS personal_values, if(erased, NULL, contact) AS contact, sk_customer,
    amount::DECIMAL(12, 2) AS amount
FROM stored JOIN details USING (entity, record_uuid) LEFT JOIN closed ON details.customer_id = closed.customer_id
