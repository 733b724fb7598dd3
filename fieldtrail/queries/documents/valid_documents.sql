-- The valid documents, with their lists as lists of JSON entries.
-- uses: decoded_messages
SELECT message_id, received_at, document_text, plain,
       d.id AS map_id, d.mapName AS map_name, d.ProjectName AS project_name, d.path AS map_path,
       d.updatedBy AS updated_by, d.tags::VARCHAR[] AS tags,
       TRY_CAST(d.updateTime AS TIMESTAMPTZ) AS update_time,
       d.connections::JSON[] AS connection_list,
       d.map.content.links::JSON[] AS link_list,
       d.map.content.transformations::JSON[] AS transformation_list
FROM (
    SELECT *, from_json(plain, '{
        "id": "VARCHAR", "mapName": "VARCHAR", "ProjectName": "VARCHAR", "path": "VARCHAR",
        "updatedBy": "VARCHAR", "updateTime": "VARCHAR", "tags": "JSON", "connections": "JSON",
        "map": {"content": {"links": "JSON", "transformations": "JSON"}}}') AS d
    FROM decoded_messages)
WHERE d.id IS NOT NULL AND d.mapName IS NOT NULL AND update_time IS NOT NULL
  AND json_type(plain, '$.map.content') = 'OBJECT'
  AND coalesce(json_type(d.tags), 'ARRAY') = 'ARRAY'
  AND coalesce(json_type(d.connections), 'ARRAY') = 'ARRAY'
  AND coalesce(json_type(d.map.content.links), 'ARRAY') = 'ARRAY'
  AND coalesce(json_type(d.map.content.transformations), 'ARRAY') = 'ARRAY'
