-- Stored documents after the valid puts; puts without an id are stored under an id derived from their seq.
WITH puts AS (
  SELECT seq, index_name,
    coalesce(doc_id, 'gen-' || left(sha256('put:' || CAST(seq AS VARCHAR)), 24)) AS doc_id, doc
  FROM index_commands
  WHERE action = 'put' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
),
last AS (SELECT index_name, doc_id, arg_max(doc, seq) AS new_doc FROM puts GROUP BY index_name, doc_id),
stored AS (SELECT index_name, doc_id, arg_max(doc, stored_at) AS doc FROM index_documents GROUP BY index_name, doc_id)
SELECT coalesce(l.index_name, s.index_name) AS index_name, coalesce(l.doc_id, s.doc_id) AS doc_id,
  coalesce(l.new_doc, s.doc) AS doc
FROM stored s FULL OUTER JOIN last l ON l.index_name = s.index_name AND l.doc_id = s.doc_id
