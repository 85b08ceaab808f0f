-- The customer dimension after a first load.
SELECT * RENAME (is_active AS source_is_active),
    row_number() OVER (ORDER BY customer_id, created_at, customer_uuid) AS sk_customer,
    created_at AS effective_from,
    lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, customer_uuid) AS effective_to,
    effective_to IS NULL AS is_active
FROM customer_records
