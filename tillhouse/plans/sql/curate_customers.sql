-- The main columns of the customer dimension after a first load.
SELECT sk_customer, customer_id, customer_uuid, name, email, full_address, effective_from, effective_to, is_active,
    source_is_active, creation_year, creation_month
FROM customer_versions
