-- The records that are no newer than something that landed before them.
SELECT entity, record_uuid, record_id, created_at,
    max(created_at) OVER (
        PARTITION BY entity ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS high_mark,
    date_diff('second', created_at, high_mark) AS seconds_behind
FROM (SELECT DISTINCT * REPLACE (created_at::TIMESTAMP AS created_at) FROM raw_identities)
QUALIFY created_at <= high_mark
