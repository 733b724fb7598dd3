-- The maps, projects, tables and hosts of each connection in use.
-- uses: steps, current_documents, linked_pairs
SELECT connection_id, count(DISTINCT s.map_id) AS maps, count(DISTINCT project_name) AS projects,
       count(DISTINCT table_name) FILTER (starting.src_id IS NOT NULL) AS tables_read,
       count(DISTINCT table_name) FILTER (ending.dst_id IS NOT NULL) AS tables_written,
       count(DISTINCT host_name) AS hosts,
       count(DISTINCT s.map_id) FILTER (NOT has_connection) AS maps_missing
FROM steps s SEMI JOIN current_documents USING (message_id)
LEFT JOIN linked_pairs starting ON starting.message_id = s.message_id AND starting.src_id = s.id
LEFT JOIN linked_pairs ending ON ending.message_id = s.message_id AND ending.dst_id = s.id
WHERE connection_id IS NOT NULL
GROUP BY connection_id
