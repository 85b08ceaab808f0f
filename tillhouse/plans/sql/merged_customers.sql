-- The clean customer table after two runs. A later record stays out if run 1 had its id and time.
SELECT *, if(landed_at < DATE '2024-07-01', 1, 2) AS run_no
FROM customer_records
QUALIFY run_no = min(run_no) OVER (PARTITION BY customer_id, created_at)
