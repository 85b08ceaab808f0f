-- The main columns of the item fact after two loads.
SELECT order_id, load_no, line_no, product_id, sk_product, quantity, line_total, created_at, order_year, order_month
FROM backfilled_item_fact
