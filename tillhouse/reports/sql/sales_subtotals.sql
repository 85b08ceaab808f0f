-- Completed sales by year, country and segment at order time, with all subtotals.
WITH sales AS (
    SELECT order_year, country_code, lower(trim(v.customer_segment, ' ')) AS customer_segment, v.customer_id,
        total_amount
    FROM order_fact JOIN customer_versions v USING (sk_customer)
    WHERE order_status = 'completed'
)
SELECT grouping(order_year, country_code, customer_segment)::INT AS total_level,
    order_year, country_code, customer_segment, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM sales
GROUP BY CUBE (order_year, country_code, customer_segment)
HAVING count(*) > 0
