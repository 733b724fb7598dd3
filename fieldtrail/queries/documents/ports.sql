-- The distinct ports of each transformation.
-- uses: transformation_entries
SELECT DISTINCT message_id, map_id, transformation_id, layer_name,
       p ->> 'ID' AS port_id, p ->> 'class' AS port_class, p ->> 'name' AS port_name,
       p ->> 'expression' AS expression,
       (p ->> 'precision')::INT AS data_precision, (p ->> 'scale')::INT AS data_scale,
       p ->> '$.adapterField.ID' AS field_id, p ->> '$.adapterField.class' AS field_class,
       p ->> '$.platformType.SID' AS platform_type
FROM (SELECT *, unnest(t -> '$.fields[*]') AS p FROM transformation_entries)
