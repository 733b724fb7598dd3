-- Each stored vertex's GUID by plain concatenation.
SELECT *, count(plain_guid) OVER (PARTITION BY plain_guid) AS sharers,
       CASE sharers WHEN 0 THEN 'lost' WHEN 1 THEN 'ok' ELSE 'collides' END AS status
FROM (
    SELECT guid, is_map, md5(IF(is_map,
        project_name || map_path || map_name || flow_path || layer_name || object_type,
        server_name || database_name || schema_name || table_name) || column_name) AS plain_guid
    FROM stored_vertices)
