-- The record that each page gets, worked out without writing an archive.
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND row_number() OVER copies > 1, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first(page_id) OVER copies, NULL) AS refers_to,
    replace(replace(url, chr(13), '%0D'), chr(10), '%0A') AS url,
    greatest(ceil(payload_bytes / 65536), 1)::INT AS n_chunks, TRUE AS intact
FROM payloads
WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, payloads.url)
