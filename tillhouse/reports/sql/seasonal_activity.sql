-- Orders and registrations per segment, season and part of the week.
WITH happened(activity, customer_segment, day, peak) AS (
    SELECT 'order', customer_segment, order_date, [11, 12, 1] FROM latest_orders UNION ALL
    SELECT 'registration', lower(trim(customer_segment, ' ')), registration_date, [11, 12, 1, 2] FROM latest_customers
)
SELECT activity, customer_segment,
    CASE WHEN month(day) IN peak THEN 'peak' WHEN month(day) BETWEEN 6 AND 8 THEN 'dip' ELSE 'normal' END AS season,
    isodow(day) >= 6 AS is_weekend, count(*) AS event_count, count(DISTINCT day) AS active_days,
    count(*) / sum(count(*)) OVER (PARTITION BY activity, customer_segment) AS event_share
FROM happened
WHERE day IS NOT NULL
GROUP BY 1, 2, 3, 4
