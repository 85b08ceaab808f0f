-- The payments of the customer with the most of them.
SELECT payment_id, f.customer_id, row_number() OVER (ORDER BY f.created_at, payment_id) AS payment_no, sk_customer,
    f.created_at, effective_from, effective_to, is_active
FROM payment_fact f JOIN customer_versions USING (sk_customer)
WHERE f.customer_id = (SELECT customer_id FROM payment_fact GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
