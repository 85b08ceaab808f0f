-- Each payer's distance over shared network addresses to the nearest customer with a chargeback.
WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT customer_id, ip_address FROM latest_payments WHERE customer_id <> 0)
    WHERE ip_address <> ''
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 20
),
links AS MATERIALIZED (SELECT a.customer_id, b.customer_id AS other FROM uses a JOIN uses b USING (ip_address)),
reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM latest_payments WHERE customer_id <> 0 AND has_chargeback
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (customer_id)
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM (SELECT DISTINCT customer_id FROM latest_payments WHERE customer_id <> 0)
LEFT JOIN reached USING (customer_id)
