-- Each buying customer's recency, frequency and money spent, scored from 1 to 5.
WITH buyers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days, count(*) AS frequency,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS monetary
    FROM completed_orders WHERE customer_id <> 0 GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
