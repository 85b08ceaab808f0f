-- Each order record with every rule that it breaks.
SELECT DISTINCT order_uuid, rule_name, order_id
FROM (
    SELECT *, unnest([
        CASE WHEN coalesce(order_id, 0) = 0 THEN 'missing_order_id' END,
        CASE WHEN coalesce(customer_id, 0) = 0 THEN 'missing_customer_id' END,
        CASE WHEN coalesce(order_date, '') = '' THEN 'missing_order_date' END,
        CASE WHEN coalesce(total_amount, 0) = 0 OR NOT isfinite(total_amount) THEN 'missing_total_amount' END,
        CASE WHEN isfinite(total_amount) AND total_amount < 0.01 THEN 'amount_too_low' END,
        CASE WHEN coalesce(len(order_items), 0) = 0 THEN 'no_items' END,
        CASE WHEN order_id NOT BETWEEN 1 AND 999999999 THEN 'id_out_of_range' END
    ]) AS rule_name
    FROM raw_orders
)
WHERE rule_name IS NOT NULL
