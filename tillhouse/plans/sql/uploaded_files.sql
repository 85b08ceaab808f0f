-- Each upload with the list of its records as JSON, or null if it is unreadable.
WITH parsed AS (SELECT object_key, entity, CASE WHEN json_valid(body) THEN body END AS document FROM raw_batch_files)
SELECT object_key, entity,
    CASE WHEN json_type(document) = 'OBJECT' THEN [json(document)]
        WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]')
    END AS records
FROM parsed
