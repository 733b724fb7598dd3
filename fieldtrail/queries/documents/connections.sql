-- The distinct connections of each valid document.
-- uses: valid_documents
SELECT DISTINCT message_id, map_id, map_name, map_path,
       c ->> 'federatedId' AS connection_id, c ->> 'name' AS connection_name,
       c ->> 'host' AS host_name, c ->> 'database' AS database_name,
       c ->> 'schema' AS schema_name, c ->> 'type' AS connection_type
FROM (SELECT *, unnest(connection_list) AS c FROM valid_documents)
