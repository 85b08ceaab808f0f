-- The customer records that each export format must give back.
SELECT unnest(['json', 'csv', 'parquet']) AS file_format, nullif(customer_uuid, '') AS customer_uuid, customer_id,
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(email, '') AS email,
    nullif(replace(address, chr(10), ', '), '') AS address, nullif(postal_code, '') AS postal_code,
    total_spent, is_active, created_at
FROM (SELECT DISTINCT * FROM raw_customers)
