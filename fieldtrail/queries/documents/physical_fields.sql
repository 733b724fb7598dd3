-- The distinct physical fields of each transformation.
-- uses: transformation_entries
SELECT DISTINCT message_id, map_id, transformation_id, layer_name, table_name,
       f ->> 'ID' AS field_id, f ->> 'class' AS field_class,
       f ->> 'nativeName' AS native_name, f ->> 'nativeType' AS native_type,
       (f ->> 'precision')::INT AS data_precision, (f ->> 'scale')::INT AS data_scale
FROM (SELECT *, unnest(t -> '$.dataAdapter.object.fields[*]') AS f FROM transformation_entries)
