-- Each transformation with its connection, its address and the start of its keys.
-- uses: valid_documents, data_objects, connections
SELECT message_id, d.map_id, d.map_name, d.map_path, d.project_name, d.update_time, d.received_at,
       transformation_id AS id, transformation_class AS class, layer_name AS layer, provider,
       object_name AS table_name, custom_query, o.connection_id, connection_name, host_name,
       c.map_id IS NOT NULL AS has_connection,
       IF(has_connection, host_name, o.connection_id) AS server_name, database_name, schema_name,
       concat_ws(chr(31), coalesce(server_name, chr(30)), coalesce(database_name, chr(30)),
                 coalesce(schema_name, chr(30)), coalesce(object_name, chr(30)), '') AS address,
       concat_ws(chr(31), coalesce(d.project_name, chr(30)), coalesce(d.map_path, chr(30)),
                 d.map_name, d.map_name, coalesce(layer_name, chr(30)), '') AS place
FROM data_objects o
JOIN valid_documents d USING (message_id)
LEFT JOIN connections c USING (message_id, connection_id)
