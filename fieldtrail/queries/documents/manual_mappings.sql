-- Hand-made assignments with the port and physical field that each feeds.
-- uses: assignment_entries, ports, physical_fields
SELECT a.*, p.port_name, p.field_id, f.native_name
FROM assignment_entries a
LEFT JOIN ports p USING (message_id, transformation_id, port_id)
LEFT JOIN physical_fields f USING (message_id, transformation_id, field_id)
WHERE a.port_id IS NOT NULL
