-- Monthly gross margin per supplier at the cost in force when each line was sold.
WITH sold AS (
    SELECT order_year, order_month, supplier_name, line_total, quantity * cost_price AS cost,
        quantity IS NOT NULL AND line_total IS NOT NULL AND cost_price IS NOT NULL AS costed
    FROM item_fact JOIN product_versions USING (sk_product)
    WHERE order_status = 'completed'
)
SELECT order_year, order_month, supplier_name, count(*) AS line_count, count(*) FILTER (costed) AS costed_lines,
    coalesce(sum(line_total) FILTER (costed), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(cost) FILTER (costed), 0)::DECIMAL(20, 2) AS goods_cost,
    (revenue - goods_cost)::DECIMAL(20, 2) AS gross_margin,
    gross_margin / nullif(revenue, 0) AS margin_rate
FROM sold
GROUP BY 1, 2, 3
