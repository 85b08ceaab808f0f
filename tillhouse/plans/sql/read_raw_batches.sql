-- The key fields of every uploaded record, and one row per unreadable file.
WITH fields AS (
    SELECT object_key, entity, record, record -> (entity[:-2] || '_id') AS id,
        record -> (CASE entity WHEN 'customers' THEN 'total_spent' WHEN 'products' THEN 'price'
            WHEN 'orders' THEN 'total_amount' ELSE 'order_amount' END) AS money
    FROM (SELECT *, unnest(records) AS record FROM uploaded_files)
)
SELECT object_key, entity, TRUE AS readable,
    CASE WHEN json_type(id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(id AS DOUBLE) % 1 = 0
        THEN try_cast(id AS BIGINT) END AS record_id,
    record ->> (entity[:-2] || '_uuid') AS record_uuid,
    try_strptime(regexp_extract(record ->> 'created_at', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        AS created_at,
    CASE WHEN json_type(money) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN money::DOUBLE END AS amount,
    CASE WHEN entity = 'orders' AND json_type(record, 'order_items') = 'ARRAY'
        THEN json_array_length(record, 'order_items')::INT END AS item_count,
    CASE WHEN entity = 'payments' THEN record ->> '$.payment_metadata.ip_address' END AS ip_address
FROM fields
UNION ALL BY NAME
SELECT object_key, entity, FALSE AS readable FROM uploaded_files WHERE records IS NULL
