-- Every distinct payment record, cleaned, with its metadata as plain columns.
WITH typed AS (
    SELECT payment_id, payment_uuid, order_id, customer_id, landed_at, payment_time, payment_metadata.*,
        lower(trim(COLUMNS('^.*_(segment|status|method|gateway|reason)$'), ' ')) AS '\0',
        upper(trim(COLUMNS('^(currency_code|payment_reference)$'), ' ')) AS '\0',
        try_cast(regexp_extract(COLUMNS('^.*_date$'), '^\d{4}-\d\d-\d\d$') AS DATE) AS '\0',
        try_strptime(
            regexp_extract(COLUMNS('^(created|updated)_at$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
        ) AS '\0',
        try_cast(COLUMNS('^.*_(amount|fee|rate|score)$')::VARCHAR AS DECIMAL(10, 2)) AS '\0'
    FROM (SELECT DISTINCT * FROM raw_payments)
)
SELECT * REPLACE (
        CASE WHEN order_amount >= 0 THEN order_amount END AS order_amount,
        CASE WHEN net_amount >= 0 THEN net_amount END AS net_amount,
        if(transaction_fee < 0, 0.00, transaction_fee) AS transaction_fee,
        if(chargeback_amount < 0, 0.00, chargeback_amount) AS chargeback_amount,
        CASE WHEN transaction_fee_rate BETWEEN 0 AND 1 THEN transaction_fee_rate END AS transaction_fee_rate,
        CASE WHEN fraud_score BETWEEN 0 AND 1 THEN fraud_score END AS fraud_score
    ),
    try_strptime(payment_date || ' ' || regexp_extract(payment_time, '^\d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        AS payment_timestamp,
    hour(payment_timestamp)::INT AS payment_hour,
    (dayofweek(payment_timestamp) + 1)::INT AS payment_day_of_week,
    CASE WHEN typed.fraud_score >= 0.8 THEN 'high' WHEN typed.fraud_score >= 0.5 THEN 'medium'
        WHEN typed.fraud_score >= 0.2 THEN 'low' ELSE 'minimal' END AS fraud_risk_level,
    (chargeback_date - payment_date)::INT AS chargeback_time_days,
    (payment_status = 'success') IS TRUE AS is_successful_payment,
    (payment_status = 'failed') IS TRUE AS is_failed_payment,
    (payment_status = 'pending') IS TRUE AS is_pending_payment,
    (typed.chargeback_amount > 0) IS TRUE AS has_chargeback,
    payment_date IS NULL AS missing_payment_date_flag,
    has_chargeback AND chargeback_date IS NULL AS missing_chargeback_date_flag,
    (chargeback_time_days > 180) IS TRUE AS long_chargeback_time_flag,
    (typed.net_amount < 0) IS TRUE AS negative_net_amount_flag,
    (has_chargeback AND payment_status IN ('success', 'failed')) IS TRUE AS status_inconsistency_flag,
    year(payment_date)::INT AS payment_year,
    month(payment_date)::INT AS payment_month
FROM typed
