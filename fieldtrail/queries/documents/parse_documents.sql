-- Each message's status and, for a valid document, its identity and list lengths.
-- uses: decoded_messages, valid_documents
SELECT message_id,
       CASE WHEN map_id IS NOT NULL THEN 'valid' WHEN m.plain IS NOT NULL THEN 'invalid'
            ELSE 'not_json' END AS status,
       map_id, map_name, project_name, map_path, updated_by, update_time,
       IF(map_id IS NULL, NULL, coalesce(len(link_list), 0))::INT AS link_count,
       IF(map_id IS NULL, NULL, coalesce(len(transformation_list), 0))::INT AS transformation_count,
       IF(map_id IS NULL, NULL, coalesce(len(connection_list), 0))::INT AS connection_count
FROM decoded_messages m LEFT JOIN valid_documents USING (message_id)
