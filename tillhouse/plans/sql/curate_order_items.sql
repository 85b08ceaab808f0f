-- The main columns of the item fact after a first load.
SELECT order_id, line_no, customer_id, product_id, sk_product, product_name, category, subcategory, brand,
    unit_price, quantity, discount_percentage, line_total, created_at, order_date, order_year, order_month
FROM item_fact
