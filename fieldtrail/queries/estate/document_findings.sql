-- The faults in each valid document's internal pointers.
-- uses: links, transformation_lineage, steps, physical_fields, assignment_entries, ports
SELECT message_id, map_id, 'dangling_link' AS finding, NULL::VARCHAR AS transformation_id,
       link_id AS item_id
FROM links ANTI JOIN transformation_lineage USING (message_id, link_id)
UNION ALL
SELECT message_id, map_id, 'unlinked_transformation', id, id
FROM steps ANTI JOIN (
    SELECT message_id, unnest([src_id, dst_id]) AS id FROM transformation_lineage
) USING (message_id, id)
UNION ALL
SELECT message_id, map_id, 'unknown_connection', id, connection_id
FROM steps WHERE connection_id IS NOT NULL AND NOT has_connection
UNION ALL
SELECT message_id, map_id, 'unnamed_field', transformation_id, field_id
FROM physical_fields WHERE native_name IS NULL
UNION ALL
SELECT message_id, map_id, 'untyped_field', transformation_id, field_id
FROM physical_fields WHERE native_type IS NULL
UNION ALL
SELECT message_id, map_id, 'dangling_manual', transformation_id, entry_id
FROM assignment_entries ANTI JOIN ports USING (message_id, transformation_id, port_id)
