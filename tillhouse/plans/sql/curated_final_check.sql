-- The checks of the star schema after two loads.
WITH versions(dimension, id, sk, effective_from, effective_to, is_active) AS (
    SELECT 1, customer_id, sk_customer, effective_from, effective_to, is_active FROM backfilled_customer_versions
    UNION ALL
    SELECT 2, product_id, sk_product, effective_from, effective_to, is_active FROM backfilled_product_versions
)
SELECT *, findings = 0 AS passed
FROM (
    SELECT 'not_one_active', count(*)
    FROM (SELECT 1 FROM versions GROUP BY dimension, id HAVING count(*) FILTER (is_active) <> 1)
    UNION ALL
    SELECT 'repeated_key', count(*) FROM (SELECT 1 FROM versions GROUP BY dimension, sk HAVING count(*) > 1)
    UNION ALL
    SELECT 'zero_length_version', count(*) FROM versions WHERE effective_from = effective_to
    UNION ALL
    SELECT 'order_loaded_twice', count(*)
    FROM (SELECT 1 FROM backfilled_order_fact GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'payment_loaded_twice', count(*)
    FROM (SELECT 1 FROM backfilled_payment_fact GROUP BY payment_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'order_without_item', count(DISTINCT order_id)
    FROM backfilled_order_fact ANTI JOIN backfilled_item_fact USING (order_id)
    UNION ALL
    SELECT 'item_without_order', count(*) FROM backfilled_item_fact ANTI JOIN backfilled_order_fact USING (order_id)
    UNION ALL
    SELECT 'payment_without_order', count(*)
    FROM backfilled_payment_fact ANTI JOIN backfilled_order_fact USING (order_id)
) checks(check_name, findings)
