-- The distinct hand-made assignments of each transformation, dangling ones included.
-- uses: transformation_entries
SELECT DISTINCT message_id, map_id, transformation_id, layer_name, m ->> 'ID' AS entry_id,
       m ->> 'fromFieldName' AS from_field, m ->> '$.toField.ID' AS port_id
FROM (SELECT *, unnest(t -> '$.manualMappings.mappingList[*]') AS m FROM transformation_entries)
