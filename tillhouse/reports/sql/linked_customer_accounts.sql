-- The lowest customer that each customer can reach through shared email addresses and phone numbers.
WITH RECURSIVE contacts AS (
    SELECT customer_id, email AS contact FROM customer_records WHERE contains(email, '@') UNION
    SELECT customer_id, phone_clean FROM customer_records WHERE replace(phone_clean, '0', '') <> ''
),
holders AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS other FROM contacts),
links AS MATERIALIZED (FROM holders UNION SELECT other, customer_id FROM holders),
reach AS (
    SELECT customer_id AS origin, customer_id FROM customer_records
    WHERE customer_id NOT IN (SELECT customer_id FROM holders WHERE other < customer_id)
    UNION
    SELECT origin, other FROM reach JOIN links USING (customer_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY customer_id)
