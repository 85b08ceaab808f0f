-- Each current product's SKU, stock value and cost price, recomputed.
SELECT product_id,
    upper(left(category, 3)) || printf('%08d', product_id) AS expected_sku,
    try_cast(price::DECIMAL(38, 2) * inventory_level AS DECIMAL(20, 2)) AS stock_value,
    try_cast(round(price::DECIMAL(38, 2) * (1 - margin), 2) AS DECIMAL(20, 2)) AS expected_cost,
    sku = expected_sku AS sku_ok,
    abs(total_value - stock_value) <= 0.01 AS value_ok,
    abs(cost_price - expected_cost) <= 0.01 AS cost_ok
FROM latest_products
