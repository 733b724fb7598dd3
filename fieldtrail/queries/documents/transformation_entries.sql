-- The distinct transformations of each valid document, as JSON.
-- uses: valid_documents
SELECT DISTINCT message_id, map_id, map_name, map_path, t ->> 'ID' AS transformation_id,
       t ->> 'class' AS transformation_class, t ->> 'name' AS layer_name,
       t ->> '$.dataAdapter.object.name' AS table_name, t
FROM (SELECT *, unnest(transformation_list) AS t FROM valid_documents)
