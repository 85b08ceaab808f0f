-- The components of all pairs of documents that share 80 percent of their four-word shingles. Ids must be unique.
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered FROM documents
),
words AS (
    SELECT doc_id, len(list) AS n_words, generate_subscripts(list, 1) AS place, unnest(list) AS word
    FROM (SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS list FROM texts)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 3 <= n_words
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
entries AS MATERIALIZED (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
