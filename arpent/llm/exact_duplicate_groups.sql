-- Each document with the one that stays of those equal to it but for white space.
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT *, count(*) OVER (PARTITION BY content) AS group_size,
           first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
