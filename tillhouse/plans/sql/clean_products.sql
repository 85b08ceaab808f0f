-- The main columns of the clean product table.
SELECT product_uuid, product_id, product_name, brand, supplier_name, supplier_country, category, subcategory,
    full_category, color, material, description, price, cost_price, profit_per_unit, total_profit_potential, margin,
    price_category, inventory_level, review_count, product_age_days, days_since_update, created_at, last_updated,
    creation_year, creation_month
FROM product_records
