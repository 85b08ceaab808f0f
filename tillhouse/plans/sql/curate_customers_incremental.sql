-- The main columns of the customer dimension after two loads.
SELECT sk_customer, customer_id, customer_uuid, full_address, effective_from, effective_to, is_active, load_no
FROM backfilled_customer_versions
