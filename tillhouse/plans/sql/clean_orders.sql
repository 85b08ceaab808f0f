-- The main columns of the clean order table.
SELECT order_uuid, order_id, customer_id, customer_segment, order_status, payment_status, payment_method,
    shipping_method, delivery_city, delivery_country, order_date, fulfillment_date, delivery_date, subtotal,
    discount_percentage, discount_amount, shipping_cost, tax_rate, tax_amount, total_amount, item_count,
    items_total, order_age_days, fulfillment_time_days, delivery_time_days, created_at, updated_at, order_year,
    order_month
FROM order_records
