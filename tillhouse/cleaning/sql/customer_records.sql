-- Every distinct customer record, cleaned as of 2025-01-01.
WITH typed AS (
    SELECT customer_id, customer_uuid, landed_at, address, customer_segment, preferred_payment_method, is_active,
        total_orders,
        array_to_string(
            [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(COLUMNS('^(.*_name|city|country)$'), ' '), ' ')],
            ' '
        ) AS '\0',
        try_cast(regexp_extract(COLUMNS('^(date_of_birth|.*_date)$'), '^\d{4}-\d\d-\d\d$') AS DATE) AS '\0',
        try_strptime(
            regexp_extract(COLUMNS('^(created|updated)_at$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
        ) AS '\0',
        lower(trim(email, ' ')) AS email,
        upper(trim(country_code, ' ')) AS country_code,
        regexp_replace(phone, '[^0-9]', '', 'g') AS phone_clean,
        try_cast(total_spent::VARCHAR AS DECIMAL(12, 2)) AS spent
    FROM (SELECT DISTINCT * FROM raw_customers)
)
SELECT *,
    concat_ws(' ', first_name, last_name) AS name,
    string_split(email, '@')[2] AS email_domain,
    concat_ws(', ', address, city, country) AS full_address,
    sha256(full_address) AS row_hash,
    floor((DATE '2025-01-01' - date_of_birth) / 365)::INT AS customer_age,
    (DATE '2025-01-01' - registration_date)::INT AS customer_tenure_days,
    (DATE '2025-01-01' - updated_at::DATE)::INT AS days_since_update,
    (DATE '2025-01-01' - last_login_date)::INT AS days_since_last_login,
    (days_since_last_login > 365) IS TRUE AS inactive_customer,
    CASE WHEN spent >= 0 THEN spent END AS total_spent,
    CASE WHEN total_orders > 0 THEN
        try_cast((((total_spent * 200)::BIGINT + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(10, 2))
    END AS avg_spent_per_order,
    row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, customer_uuid DESC) = 1 AS is_current,
    year(created_at)::INT AS creation_year,
    month(created_at)::INT AS creation_month
FROM typed
