-- Each customer's runs of consecutive versions with the same address.
WITH compared AS (
    SELECT *, row_hash IS DISTINCT FROM lag(row_hash) OVER history AS moved FROM customer_records
    WINDOW history AS (PARTITION BY customer_id ORDER BY created_at, customer_uuid)
),
counted AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY customer_id ORDER BY created_at, customer_uuid))::INT AS period_no
    FROM compared
)
SELECT customer_id, period_no, full_address, row_hash, min(created_at) AS effective_from,
    lead(min(created_at)) OVER (PARTITION BY customer_id ORDER BY period_no) AS effective_to, count(*) AS version_count
FROM counted
GROUP BY 1, 2, 3, 4
