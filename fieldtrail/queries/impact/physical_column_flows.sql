-- The shortest routes between physical vertices through ports only.
-- uses: sound_edges
WITH RECURSIVE reach(origin, vertex, hops) USING KEY (origin, vertex) AS (
    SELECT src, dst, 1 FROM sound_edges JOIN stored_vertices ON guid = src WHERE NOT is_map
    UNION ALL
    SELECT DISTINCT r.origin, dst, r.hops + 1
    FROM reach r JOIN stored_vertices ON guid = r.vertex AND is_map JOIN sound_edges ON src = guid
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.vertex = dst)
SELECT s.guid AS src_guid, s.table_name AS src_table, s.column_name AS src_column,
       s.data_type AS src_type, d.guid AS dst_guid, d.table_name AS dst_table,
       d.column_name AS dst_column, d.data_type AS dst_type, hops
FROM reach JOIN stored_vertices s ON s.guid = origin JOIN stored_vertices d ON d.guid = vertex
WHERE NOT d.is_map
