-- Stored documents named by no delete command.
SELECT d.index_name, d.doc_id, d.doc
FROM index_documents d
WHERE NOT EXISTS (
  SELECT 1 FROM index_commands c
  WHERE c.action = 'delete' AND c.doc_id IS NOT NULL
    AND c.index_name = d.index_name AND c.doc_id = d.doc_id)
