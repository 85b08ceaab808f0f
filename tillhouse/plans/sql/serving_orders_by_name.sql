-- The order fact in the declared serving columns.
SELECT order_id, customer_id, order_date, order_status, total_amount::DECIMAL(12, 2) AS total_amount,
    NULL::DECIMAL(10, 2) AS shipping_amount, tax_amount, discount_amount::DECIMAL(12, 2) AS discount_amount,
    NULL::DECIMAL(12, 2) AS grand_total, shipping_method, NULL::VARCHAR AS shipping_country, sk_customer,
    order_year, order_month
FROM order_fact
