-- Each current order's amounts, recomputed from its lines.
WITH exact AS (
    SELECT *,
        coalesce(len([
            1 FOR i IN order_items
            IF abs(i.line_total - i.unit_price::DECIMAL(38, 2) * i.quantity * (1 - i.discount_percentage)) > 0.01
        ]), 0)::INT AS bad_lines,
        coalesce(items_total, 0)::DECIMAL(20, 2) AS expected_subtotal,
        expected_subtotal * discount_percentage AS discount,
        0.08 * (expected_subtotal - discount) AS tax
    FROM latest_orders
),
rounded AS (
    SELECT *, round(discount, 2)::DECIMAL(20, 2) AS expected_discount, round(tax, 2)::DECIMAL(20, 2) AS expected_tax,
        round(expected_subtotal - discount + shipping_cost + tax, 2)::DECIMAL(20, 2) AS expected_total,
        [abs(expected_subtotal - subtotal), abs(expected_discount - discount_amount), abs(expected_tax - tax_amount),
            abs(expected_total - total_amount)] AS gaps
    FROM exact
)
SELECT order_id, bad_lines, expected_subtotal, expected_discount, expected_tax, expected_total, total_amount,
    CASE WHEN bad_lines > 0 OR list_max(gaps) > 0.01 THEN 'mismatch' WHEN list_count(gaps) < 4 THEN 'unknown'
        ELSE 'ok' END AS verdict
FROM rounded
