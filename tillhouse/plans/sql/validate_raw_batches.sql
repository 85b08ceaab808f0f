-- The verdict on each upload.
WITH required(entity, texts, ids, amounts) AS (
    VALUES ('customers', ['email', 'country', 'registration_date'], ['customer_id'], []),
        ('products', ['product_name', 'category'], ['product_id'], ['price', 'inventory_level']),
        ('orders', ['order_date'], ['order_id', 'customer_id'], ['total_amount']),
        ('payments', ['payment_method', 'payment_status'], ['payment_id', 'order_id'], ['order_amount'])
),
judged AS (
    SELECT object_key,
        list_bool_and(
            [((record ->> field) <> '') IS TRUE FOR field IN texts]
            || [(try_cast((record -> field)::VARCHAR AS DOUBLE) = 0) IS NOT TRUE FOR field IN texts]
            || [(try_cast((record -> field)::VARCHAR AS DOUBLE) <> 0) IS TRUE FOR field IN ids]
            || [(try_cast((record -> field)::VARCHAR AS DOUBLE) > 0) IS TRUE FOR field IN amounts]
        ) AND (entity <> 'customers' OR contains(record ->> 'email', '@')) AS sound,
        CASE WHEN entity = 'payments' AND (record ->> 'payment_status') = 'success' THEN record ->> 'order_id' END
            AS paid_order
    FROM (SELECT *, unnest(records) AS record FROM uploaded_files) JOIN required USING (entity)
),
per_file AS (
    SELECT object_key, count(*) FILTER (NOT sound) AS bad, count(paid_order) > count(DISTINCT paid_order) AS paid_twice
    FROM judged GROUP BY object_key
)
SELECT object_key, entity, len(records) AS record_count,
    CASE WHEN records IS NOT NULL THEN coalesce(bad, 0) END AS bad_records,
    CASE WHEN records IS NULL THEN 'unreadable' WHEN record_count = 0 THEN 'empty' WHEN bad > 0 THEN 'bad_record'
        WHEN paid_twice THEN 'double_success' ELSE 'accepted' END AS verdict
FROM uploaded_files LEFT JOIN per_file USING (object_key)
