-- The item fact after two loads, each keyed by the versions that had been loaded by then.
WITH offered AS (
    SELECT * FROM merged_orders JOIN (VALUES (1), (2)) loads(load_no) ON run_no <= load_no
    QUALIFY row_number() OVER (PARTITION BY load_no, order_id ORDER BY created_at DESC, order_uuid DESC) = 1
),
known AS (
    SELECT loads.load_no, product_id, created_at, arg_max(sk_product, product_uuid) AS sk_product
    FROM backfilled_product_versions v JOIN (VALUES (1), (2)) loads(load_no) ON v.load_no <= loads.load_no
    GROUP BY ALL
),
keyed AS (
    SELECT f.*, v.sk_product
    FROM (SELECT l.*, load_no FROM offered JOIN record_lines l USING (order_uuid)) f
    ASOF JOIN known v ON f.load_no = v.load_no AND f.product_id = v.product_id AND f.created_at >= v.created_at
)
SELECT * FROM keyed
WHERE load_no = 1 OR created_at > (SELECT coalesce(max(created_at), '-infinity') FROM keyed WHERE load_no = 1)
