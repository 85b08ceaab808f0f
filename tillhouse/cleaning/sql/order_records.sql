-- Every distinct order record, cleaned as of 2025-01-01.
WITH typed AS (
    SELECT order_id, order_uuid, customer_id, landed_at,
        lower(trim(COLUMNS('^.*_(segment|status|method)$'), ' ')) AS '\0',
        array_to_string(
            [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(COLUMNS('^delivery_(city|country)$'), ' '), ' ')],
            ' '
        ) AS '\0',
        try_cast(regexp_extract(COLUMNS('^.*_date$'), '^\d{4}-\d\d-\d\d$') AS DATE) AS '\0',
        try_strptime(
            regexp_extract(COLUMNS('^(created|updated)_at$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
        ) AS '\0',
        try_cast(COLUMNS('^(subtotal|.*_(amount|cost|percentage|rate))$')::VARCHAR AS DECIMAL(10, 2)) AS '\0',
        [
            {
                'product_id': i.product_id, 'product_name': i.product_name, 'category': i.category,
                'subcategory': i.subcategory, 'brand': i.brand, 'quantity': i.quantity,
                'unit_price': try_cast(i.unit_price::VARCHAR AS DECIMAL(10, 2)),
                'discount_percentage': try_cast(i.discount_percentage::VARCHAR AS DECIMAL(10, 2)),
                'line_total': try_cast(i.line_total::VARCHAR AS DECIMAL(10, 2))
            }
            FOR i IN order_items
        ] AS order_items
    FROM (SELECT DISTINCT * FROM raw_orders)
),
checked AS (
    SELECT * REPLACE (
        CASE WHEN subtotal >= 0 THEN subtotal END AS subtotal,
        CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
        if(shipping_cost < 0, 0.00, shipping_cost) AS shipping_cost,
        if(discount_amount < 0, 0.00, discount_amount) AS discount_amount,
        if(tax_amount < 0, 0.00, tax_amount) AS tax_amount,
        CASE WHEN discount_percentage BETWEEN 0 AND 1 THEN discount_percentage END AS discount_percentage,
        CASE WHEN tax_rate BETWEEN 0 AND 1 THEN tax_rate END AS tax_rate
    )
    FROM typed
)
SELECT *,
    len(order_items)::INT AS item_count,
    list_sum([i.line_total FOR i IN order_items])::DECIMAL(20, 2) AS items_total,
    (DATE '2025-01-01' - order_date)::INT AS order_age_days,
    (fulfillment_date - order_date)::INT AS fulfillment_time_days,
    (delivery_date - fulfillment_date)::INT AS delivery_time_days,
    (discount_percentage > 0.5) IS TRUE AS high_discount_flag,
    fulfillment_date IS NULL AS missing_fulfillment_flag,
    delivery_date IS NULL AS missing_delivery_flag,
    (fulfillment_time_days > 14) IS TRUE AS long_fulfillment_flag,
    (delivery_time_days > 30) IS TRUE AS long_delivery_flag,
    (order_status = 'cancelled' AND shipping_cost > 0) IS TRUE AS cancelled_with_shipping_flag,
    (order_status = 'completed' AND payment_status <> 'paid' OR order_status = 'cancelled' AND payment_status = 'paid')
        IS TRUE AS status_inconsistency_flag,
    year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month
FROM checked
