-- Every month end rebuilt from the records that had landed by then, and compared with the one before.
WITH month_ends AS (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS report_month FROM order_records),
known AS (
    SELECT report_month, order_status, date_trunc('month', order_date)::DATE AS sales_month, total_amount
    FROM order_records JOIN month_ends ON date_trunc('month', landed_at) <= report_month
    QUALIFY row_number() OVER (PARTITION BY report_month, order_id ORDER BY created_at DESC, order_uuid DESC) = 1
),
sales AS (SELECT * FROM known WHERE order_status = 'completed' AND sales_month IS NOT NULL),
figures AS (
    SELECT sales_month, report_month, count(order_status) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT sales_month FROM sales) CROSS JOIN month_ends
    LEFT JOIN sales USING (sales_month, report_month)
    GROUP BY ALL
)
SELECT *, order_count - lag(order_count, 1, 0) OVER months AS order_change,
    (revenue - lag(revenue, 1, 0) OVER months)::DECIMAL(20, 2) AS revenue_change
FROM figures
WINDOW months AS (PARTITION BY sales_month ORDER BY report_month)
QUALIFY order_change <> 0 OR revenue_change <> 0
