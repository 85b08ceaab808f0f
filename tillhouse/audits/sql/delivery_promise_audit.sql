-- Each current order's deadlines, moved off weekends, and the days by which it missed them.
WITH promised AS (
    SELECT *, order_date + 2 AS ready, fulfillment_date + transit AS arrival
    FROM latest_orders
    JOIN (VALUES ('standard', 7), ('express', 3), ('overnight', 1), ('pickup', NULL)) days(shipping_method, transit)
        USING (shipping_method)
    WHERE order_date IS NOT NULL
)
SELECT order_id, shipping_method,
    if(shipping_method = 'pickup', order_date, ready + [0, 0, 0, 0, 0, 2, 1][isodow(ready)]) AS fulfillment_due,
    arrival + [0, 0, 0, 0, 0, 2, 1][isodow(arrival)] AS delivery_due,
    if(fulfillment_date < fulfillment_due, 0, fulfillment_date - fulfillment_due)::INT AS fulfillment_days_late,
    if(delivery_date < delivery_due, 0, delivery_date - delivery_due)::INT AS delivery_days_late
FROM promised
