-- The customer dimension after two loads.
WITH first_load AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, created_at, customer_uuid) AS sk_customer
    FROM merged_customers WHERE run_no = 1
),
newer AS (
    SELECT * FROM merged_customers WHERE created_at > (SELECT coalesce(max(created_at), '-infinity') FROM first_load)
),
closed AS (
    SELECT * EXCLUDE (sk_customer) FROM first_load SEMI JOIN newer USING (customer_id)
    QUALIFY sk_customer = max(sk_customer) OVER (PARTITION BY customer_id)
),
second_load AS (
    SELECT *,
        (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY customer_id, created_at, customer_uuid)
    FROM (FROM closed UNION ALL FROM newer)
)
SELECT * EXCLUDE (is_active) RENAME (run_no AS load_no),
    created_at AS effective_from,
    lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, customer_uuid) AS effective_to,
    effective_to IS NULL AS is_active
FROM (FROM first_load UNION ALL FROM second_load WHERE run_no = 2)
