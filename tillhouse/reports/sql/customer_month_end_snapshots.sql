-- The customer base at each month end from 2022 to 2024.
WITH month_ends AS (
    SELECT last_day(day) AS month_end FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) days(day)
),
states AS (
    SELECT * FROM month_ends JOIN customer_records ON created_at::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, customer_id ORDER BY created_at DESC, customer_uuid DESC) = 1
)
SELECT month_end, country_code, lower(trim(customer_segment, ' ')) AS customer_segment, count(*) AS customer_count,
    count(*) FILTER (is_active) AS open_accounts
FROM states
GROUP BY 1, 2, 3
