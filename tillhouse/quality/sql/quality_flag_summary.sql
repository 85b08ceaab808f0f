-- The monthly rate of every quality flag.
WITH flags AS (
    SELECT 'customers' AS entity, landed_at, inactive_customer FROM customer_records UNION ALL BY NAME
    SELECT 'products' AS entity, landed_at, COLUMNS('_flag$') FROM product_records UNION ALL BY NAME
    SELECT 'orders' AS entity, landed_at, COLUMNS('_flag$') FROM order_records UNION ALL BY NAME
    SELECT 'payments' AS entity, landed_at, COLUMNS('_flag$') FROM payment_records
)
SELECT entity, flag_name, date_trunc('month', landed_at)::DATE AS landed_month, count(*) AS record_count,
    count(*) FILTER (raised) AS flagged_count, flagged_count / record_count AS flagged_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (entity, landed_at)) INTO NAME flag_name VALUE raised)
GROUP BY 1, 2, 3
