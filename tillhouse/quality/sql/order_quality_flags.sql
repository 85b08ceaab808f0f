-- Each order record's flags.
SELECT order_uuid, order_id, high_discount_flag, missing_fulfillment_flag, missing_delivery_flag,
    long_fulfillment_flag, long_delivery_flag, cancelled_with_shipping_flag, status_inconsistency_flag
FROM order_records
