-- The greatest and the next free id of each entity.
SELECT entity, max(record_id) AS max_id, CASE WHEN max_id >= 1 THEN max_id + 1 ELSE 1 END AS next_id
FROM unnest(['customers', 'products', 'orders', 'payments']) entities(entity) LEFT JOIN raw_identities USING (entity)
GROUP BY entity
