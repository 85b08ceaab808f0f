-- The days that each active product's stock lasts at the rate of the last 90 days of 2024.
WITH sold AS (
    SELECT product_id, sum(quantity) AS units FROM latest_lines
    WHERE order_status = 'completed' AND quantity > 0 AND order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
    GROUP BY product_id
)
SELECT product_id, category, inventory_level, coalesce(units, 0)::BIGINT AS units_sold,
    if(inventory_level < 0, 0, inventory_level) * 90 / units AS days_of_cover
FROM latest_products LEFT JOIN sold USING (product_id)
WHERE is_active
