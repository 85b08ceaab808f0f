-- The customer key of each order fact row before and after the skipped versions are added.
WITH repaired AS (
    SELECT customer_id, customer_uuid, created_at, sk_customer FROM backfilled_customer_versions
    UNION ALL
    SELECT customer_id, customer_uuid, created_at,
        (SELECT coalesce(max(sk_customer), 0) FROM backfilled_customer_versions)
            + row_number() OVER (ORDER BY customer_id, created_at, customer_uuid)
    FROM customer_records ANTI JOIN backfilled_customer_versions USING (customer_uuid)
)
SELECT f.order_uuid, f.order_id, f.customer_id, f.sk_customer AS old_sk_customer, v.sk_customer, v.customer_uuid,
    f.sk_customer <> v.sk_customer AS rekeyed
FROM backfilled_order_fact f
ASOF JOIN (FROM repaired QUALIFY customer_uuid = max(customer_uuid) OVER (PARTITION BY customer_id, created_at)) v
    ON f.customer_id = v.customer_id AND f.created_at >= v.created_at
