-- Order-to-door days per year, shipping method and country.
SELECT order_year, shipping_method, delivery_country, count(*) AS order_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days,
    max(days) AS max_days
FROM (SELECT *, (delivery_date - order_date)::INT AS days FROM latest_orders)
WHERE days >= 0
GROUP BY 1, 2, 3
