-- Each product record's rating and catalogue flags.
SELECT product_uuid, product_id, product_rating, low_rating_flag, low_stock_flag, old_product_flag,
    status_inconsistency_flag
FROM product_records
