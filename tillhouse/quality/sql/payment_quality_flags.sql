-- Each payment record's outcome and flags.
SELECT payment_uuid, payment_id, is_successful_payment, is_failed_payment, is_pending_payment, has_chargeback,
    missing_payment_date_flag, missing_chargeback_date_flag, long_chargeback_time_flag, negative_net_amount_flag,
    status_inconsistency_flag
FROM payment_records
