-- The order fact after a first load.
SELECT f.*, v.sk_customer
FROM latest_orders f
JOIN customer_versions v ON f.customer_id = v.customer_id
    AND v.effective_from <= f.created_at AND f.created_at < coalesce(v.effective_to, 'infinity')
