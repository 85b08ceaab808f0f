-- The main columns of the clean customer table.
SELECT customer_uuid, customer_id, first_name, last_name, name, email, email_domain, phone_clean, city, country,
    country_code, full_address, date_of_birth, registration_date, last_login_date, customer_age,
    customer_tenure_days, days_since_update, days_since_last_login, inactive_customer, total_spent,
    avg_spent_per_order, row_hash, is_current, created_at, updated_at, creation_year, creation_month
FROM customer_records
