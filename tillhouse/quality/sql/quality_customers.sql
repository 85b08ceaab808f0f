-- Each customer record with every rule that it breaks.
SELECT DISTINCT customer_uuid, rule_name, customer_id
FROM (
    SELECT *, unnest([
        CASE WHEN coalesce(customer_id, 0) = 0 THEN 'missing_customer_id' END,
        CASE WHEN coalesce(email, '') = '' THEN 'missing_email' END,
        CASE WHEN coalesce(country, '') = '' THEN 'missing_country' END,
        CASE WHEN coalesce(registration_date, '') = '' THEN 'missing_registration_date' END,
        CASE WHEN email <> '' AND email NOT LIKE '%@%' THEN 'email_without_at' END,
        CASE WHEN customer_id NOT BETWEEN 1 AND 999999999 THEN 'id_out_of_range' END
    ]) AS rule_name
    FROM raw_customers
)
WHERE rule_name IS NOT NULL
