-- Each month's new customers by attribute value.
WITH attributes(day, attribute_name, attribute_value) AS (
    SELECT registration_date,
        unnest(['customer_segment', 'country', 'preferred_payment_method']),
        unnest([lower(trim(customer_segment, ' ')), country, lower(trim(preferred_payment_method, ' '))])
    FROM latest_customers
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY month_start, attribute_name) AS mix_share
FROM (
    SELECT date_trunc('month', day)::DATE AS month_start, attribute_name, attribute_value, count(*) AS row_count
    FROM attributes WHERE day IS NOT NULL GROUP BY ALL
)
