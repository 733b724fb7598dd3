-- The distinct transformations of each valid document.
-- uses: transformation_entries
SELECT message_id, map_id, transformation_id, layer_name, transformation_class, map_name, map_path
FROM transformation_entries
