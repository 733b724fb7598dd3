-- Each map's current document and its number of valid messages.
-- uses: current_documents
SELECT map_id, message_id, update_time, map_name, project_name, updated_by, transformation_count,
       messages
FROM current_documents
