-- The origins that reach each physical vertex.
-- uses: distances, sound_edges
SELECT v.guid, o.guid AS origin_guid, hops, v.table_name, v.column_name,
       o.table_name AS origin_table, o.column_name AS origin_column,
       NOT o.is_map AS origin_is_physical
FROM distances JOIN stored_vertices o ON o.guid = origin JOIN stored_vertices v ON v.guid = vertex
WHERE NOT v.is_map AND origin NOT IN (SELECT dst FROM sound_edges WHERE src <> dst)
