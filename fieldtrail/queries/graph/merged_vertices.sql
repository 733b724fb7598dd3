-- The stored and the new vertices, with incoming types where there are any.
-- uses: new_vertices, incoming_types
SELECT guid, is_map, is_visible, map_name, layer_name, table_name, column_name,
       IF(message_id IS NULL, data_type, new_type) AS data_type,
       IF(message_id IS NULL, data_precision, new_precision) AS data_precision,
       IF(message_id IS NULL, data_scale, new_scale) AS data_scale
FROM (FROM stored_vertices UNION ALL BY NAME FROM new_vertices)
LEFT JOIN incoming_types USING (guid)
