-- Each transformation with its table, provider, connection and SQL.
-- uses: transformation_entries
SELECT message_id, map_id, transformation_id, transformation_class, layer_name,
       t ->> '$.dataAdapter.typeSystem' AS provider,
       replace(t ->> '$.dataAdapter.connectionId', 'saas:@', '') AS connection_id,
       o ->> 'ID' AS object_id, o ->> 'class' AS object_class, o ->> 'label' AS object_label,
       o ->> 'name' AS object_name, o ->> 'path' AS object_path,
       o ->> 'objectType' AS object_type, o ->> 'customQuery' AS custom_query
FROM (SELECT *, t -> '$.dataAdapter.object' AS o FROM transformation_entries)
