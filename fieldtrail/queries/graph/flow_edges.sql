-- The one to three edges of every lineage row.
-- uses: column_flows
WITH flows AS (SELECT * FROM column_flows WHERE known_by = 'name')
SELECT message_id, map_id, update_time, src_port_guid AS src, dst_port_guid AS dst, 'map' AS kind
FROM flows
UNION ALL
SELECT message_id, map_id, update_time, src_data_guid, src_port_guid, 'read'
FROM flows WHERE src_role = 'Source'
UNION ALL
SELECT message_id, map_id, update_time, dst_port_guid, dst_data_guid, 'write'
FROM flows WHERE dst_role = 'Target'
