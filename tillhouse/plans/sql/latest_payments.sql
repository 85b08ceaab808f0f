-- The latest cleaned record of each payment.
SELECT * FROM payment_records
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY created_at DESC, payment_uuid DESC) = 1
