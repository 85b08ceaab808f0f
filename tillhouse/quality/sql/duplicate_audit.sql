-- Copies, versions and merge key clashes per raw table.
WITH counted AS (
    SELECT *, record_id || ' ' || created_at AS merge_key,
        count(DISTINCT record_uuid) OVER (PARTITION BY entity, record_id, created_at) AS same_key,
        count(DISTINCT record_uuid) OVER (PARTITION BY entity, record_id) AS same_id
    FROM raw_identities
)
SELECT entity, count(record_id) AS raw_rows, count(DISTINCT record_uuid) AS distinct_rows,
    count(DISTINCT record_id) AS distinct_ids, count(DISTINCT merge_key) AS distinct_keys,
    count(DISTINCT merge_key) FILTER (same_key > 1) AS clashing_keys, coalesce(max(same_id), 0) AS max_versions
FROM unnest(['customers', 'products', 'orders', 'payments']) entities(entity) LEFT JOIN counted USING (entity)
GROUP BY entity
