-- The column flows of each map's current document.
-- uses: column_flows, current_documents
SELECT * FROM column_flows SEMI JOIN current_documents USING (message_id) WHERE known_by = 'name'
