-- Retention and value so far of each monthly cohort of first-time buyers.
WITH bought AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM completed_orders WHERE customer_id <> 0
),
sized AS (
    SELECT *, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM bought
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM sized
GROUP BY 1, 2, 3
