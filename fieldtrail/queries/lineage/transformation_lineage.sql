-- Each resolved link with the layer, table and connection at both ends.
-- uses: links, steps
SELECT l.message_id, l.map_id, link_id,
       s.id AS src_id, s.class AS src_class, s.layer AS src_layer, s.provider AS src_provider,
       s.table_name AS src_table, s.custom_query AS src_sql,
       s.connection_name AS src_connection_name, s.host_name AS src_host,
       s.database_name AS src_database, s.schema_name AS src_schema,
       d.id AS dst_id, d.class AS dst_class, d.layer AS dst_layer, d.provider AS dst_provider,
       d.table_name AS dst_table, d.custom_query AS dst_sql,
       d.connection_name AS dst_connection_name, d.host_name AS dst_host,
       d.database_name AS dst_database, d.schema_name AS dst_schema
FROM links l
JOIN steps s ON s.message_id = l.message_id AND s.id = from_id AND s.class = from_class
JOIN steps d ON d.message_id = l.message_id AND d.id = to_id AND d.class = to_class
