-- The stored vertices whose incoming type differs.
-- uses: incoming_types
SELECT guid, is_map, column_name, data_type AS old_type, data_precision AS old_precision,
       data_scale AS old_scale, new_type, new_precision, new_scale, message_id
FROM stored_vertices JOIN incoming_types USING (guid)
WHERE data_type IS DISTINCT FROM new_type OR data_precision IS DISTINCT FROM new_precision
   OR data_scale IS DISTINCT FROM new_scale
