-- The latest cleaned record of each customer.
SELECT * FROM customer_records
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, customer_uuid DESC) = 1
