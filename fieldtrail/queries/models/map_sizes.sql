-- The five entity counts of each current document.
-- uses: current_documents, data_objects, links, physical_fields, ports, manual_mappings
SELECT map_id,
       (SELECT count(*) FROM data_objects WHERE message_id = d.message_id) AS transformations,
       (SELECT count(*) FROM links WHERE message_id = d.message_id) AS links,
       (SELECT count(*) FROM physical_fields WHERE message_id = d.message_id) AS physical_fields,
       (SELECT count(*) FROM ports WHERE message_id = d.message_id) AS ports,
       (SELECT count(*) FROM manual_mappings WHERE message_id = d.message_id) AS manual_mappings
FROM current_documents d
