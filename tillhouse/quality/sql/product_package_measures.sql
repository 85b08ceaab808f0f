-- Each product record's sides, volume and weight class.
SELECT product_uuid, product_id, length_cm, width_cm, height_cm, volume_cm3, dimensions_ratio,
    invalid_dimensions_flag, weight, weight_category
FROM product_records
