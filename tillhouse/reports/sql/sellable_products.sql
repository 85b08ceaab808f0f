-- The products of each category that are on sale and in stock.
SELECT category, count(*) AS product_count, count(*) FILTER (sellable) AS sellable_count,
    coalesce(sum(inventory_level) FILTER (sellable), 0)::BIGINT AS stock_units,
    coalesce(sum(price * inventory_level) FILTER (sellable), 0)::DECIMAL(24, 2) AS stock_value
FROM (SELECT *, is_active AND inventory_level > 0 AS sellable FROM latest_products)
GROUP BY category
