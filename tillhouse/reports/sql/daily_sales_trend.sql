-- Daily revenue per country with trailing and year-to-date totals.
WITH daily AS (
    SELECT delivery_country, order_date, count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM completed_orders GROUP BY ALL
)
SELECT d.*,
    (sum(e.revenue) FILTER (d.order_date - e.order_date < 7))::DECIMAL(20, 2) AS revenue_7d,
    (sum(e.revenue) FILTER (d.order_date - e.order_date < 28))::DECIMAL(20, 2) AS revenue_28d,
    (sum(e.revenue) FILTER (year(d.order_date) = year(e.order_date)))::DECIMAL(20, 2) AS revenue_ytd
FROM daily d JOIN daily e ON d.delivery_country IS NOT DISTINCT FROM e.delivery_country AND e.order_date <= d.order_date
GROUP BY ALL
