-- The rows that entered, were offered to and were loaded into each curated table.
SELECT * EXCLUDE (active_rows), candidate_rows - loaded_rows AS unmatched_rows, active_rows,
    100 * active_rows / nullif(loaded_rows, 0) AS active_percent
FROM (
    SELECT 'dim_customers', count(*), count(DISTINCT customer_id), count(*), count(*), count(*) FILTER (is_active)
    FROM customer_versions
    UNION ALL
    SELECT 'dim_products', count(*), count(DISTINCT product_id), count(*), count(*), count(*) FILTER (is_active)
    FROM product_versions
    UNION ALL
    SELECT 'fact_orders', count(*), count(DISTINCT order_id), (SELECT count(*) FROM latest_orders),
        (SELECT count(*) FROM order_fact), NULL
    FROM order_records
    UNION ALL
    SELECT 'fact_order_items', count(*), count(DISTINCT order_id), (SELECT count(*) FROM latest_lines),
        (SELECT count(*) FROM item_fact), NULL
    FROM order_records
    UNION ALL
    SELECT 'fact_payments', count(*), count(DISTINCT payment_id), (SELECT count(*) FROM latest_payments),
        (SELECT count(*) FROM payment_fact), NULL
    FROM payment_records
) counts(table_name, source_rows, source_ids, candidate_rows, loaded_rows, active_rows)
