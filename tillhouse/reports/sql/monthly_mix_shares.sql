-- Each month's orders and lines by attribute value.
WITH attributes(day, attribute_name, attribute_value) AS (
    SELECT order_date,
        unnest(['customer_segment', 'delivery_country', 'payment_method', 'shipping_method', 'order_status']),
        unnest([customer_segment, delivery_country, payment_method, shipping_method, order_status])
    FROM latest_orders
    UNION ALL
    SELECT order_date, 'category', lower(trim(category, ' ')) FROM latest_lines
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY month_start, attribute_name) AS mix_share
FROM (
    SELECT date_trunc('month', day)::DATE AS month_start, attribute_name, attribute_value, count(*) AS row_count
    FROM attributes WHERE day IS NOT NULL GROUP BY ALL
)
