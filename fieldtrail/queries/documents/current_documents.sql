-- Each map's valid document with the greatest update time, then message id.
-- uses: valid_documents
SELECT message_id, map_id, map_name, project_name, updated_by, update_time, tags,
       coalesce(len(transformation_list), 0)::INT AS transformation_count,
       count(*) OVER (PARTITION BY map_id) AS messages
FROM valid_documents
QUALIFY row_number() OVER (PARTITION BY map_id ORDER BY update_time DESC, message_id DESC) = 1
