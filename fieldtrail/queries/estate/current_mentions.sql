-- The named physical fields of each map's current document.
-- uses: column_mentions, current_documents
SELECT * FROM column_mentions SEMI JOIN current_documents USING (message_id)
