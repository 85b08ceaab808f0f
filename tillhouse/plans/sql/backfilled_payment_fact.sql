-- The payment fact after two loads, each keyed by the versions that had been loaded by then.
WITH offered AS (
    SELECT * FROM merged_payments JOIN (VALUES (1), (2)) loads(load_no) ON run_no <= load_no
    QUALIFY row_number() OVER (PARTITION BY load_no, payment_id ORDER BY created_at DESC, payment_uuid DESC) = 1
),
known AS (
    SELECT loads.load_no, customer_id, created_at, arg_max(sk_customer, customer_uuid) AS sk_customer
    FROM backfilled_customer_versions v JOIN (VALUES (1), (2)) loads(load_no) ON v.load_no <= loads.load_no
    GROUP BY ALL
),
keyed AS (
    SELECT f.*, v.sk_customer
    FROM offered f
    ASOF JOIN known v ON f.load_no = v.load_no AND f.customer_id = v.customer_id AND f.created_at >= v.created_at
)
SELECT * FROM keyed
WHERE load_no = 1 OR created_at > (SELECT coalesce(max(created_at), '-infinity') FROM keyed WHERE load_no = 1)
