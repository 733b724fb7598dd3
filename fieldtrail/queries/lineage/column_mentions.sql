-- Each named physical field with its step and physical GUID.
-- uses: steps, physical_fields
SELECT s.*, field_id, native_name AS column_name, native_type AS data_type, data_precision,
       data_scale, md5(address || native_name) AS guid
FROM steps s JOIN physical_fields f ON f.message_id = s.message_id AND f.transformation_id = s.id
WHERE native_name IS NOT NULL
