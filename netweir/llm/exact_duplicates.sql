SELECT
  doc_id,
  first_value(doc_id) OVER (PARTITION BY bare ORDER BY length(whole) DESC, doc_id) AS keep_id,
  count(*) OVER (PARTITION BY bare) AS group_size,
  doc_id = keep_id AS kept,
  sha256(bare) AS text_sha256
FROM (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents
)
