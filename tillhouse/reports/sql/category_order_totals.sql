-- The whole value of the current orders that contain each category.
SELECT category, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM (SELECT DISTINCT order_id, lower(trim(category, ' ')) AS category FROM latest_lines)
JOIN latest_orders USING (order_id)
GROUP BY category
