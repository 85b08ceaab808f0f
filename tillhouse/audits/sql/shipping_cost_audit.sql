-- The current orders whose shipping cost is missing or out of range.
WITH banded AS (
    SELECT *, shipping_method = 'standard' AND subtotal >= 100 AS free
    FROM latest_orders
    LEFT JOIN (VALUES ('standard', 10, 25), ('express', 25, 55), ('overnight', 37.5, 75), ('pickup', 0, 0))
        prices(shipping_method, lowest, highest) USING (shipping_method)
)
SELECT order_id, shipping_method, subtotal, shipping_cost,
    if(free, 0, lowest)::DECIMAL(10, 2) AS min_cost, if(free, 0, highest)::DECIMAL(10, 2) AS max_cost,
    CASE WHEN min_cost IS NULL THEN 'unknown_method' WHEN shipping_cost IS NULL THEN 'missing_cost'
        WHEN shipping_cost > max_cost THEN 'overcharged' WHEN shipping_cost < min_cost THEN 'undercharged'
    END AS finding
FROM banded
WHERE finding IS NOT NULL
