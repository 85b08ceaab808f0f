-- The ten products with the most revenue per year and category.
WITH totals AS (
    SELECT order_year, lower(trim(category, ' ')) AS category, product_id,
        coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM latest_lines
    WHERE order_status = 'completed' AND order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT order_year, category,
    (row_number() OVER (PARTITION BY order_year, category ORDER BY revenue DESC, product_id))::INT AS sales_rank,
    product_id, revenue, units
FROM totals
QUALIFY sales_rank <= 10
