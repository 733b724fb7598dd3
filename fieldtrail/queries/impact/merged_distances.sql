-- The least number of edges between the physical vertices of the merged graph.
-- uses: merged_vertices, merged_edges
WITH RECURSIVE usable AS (SELECT * FROM merged_edges SEMI JOIN merged_vertices ON guid = dst),
reach(origin, vertex, hops) USING KEY (origin, vertex) AS (
    SELECT guid, guid, 0 FROM merged_vertices WHERE NOT is_map
    UNION ALL
    SELECT DISTINCT r.origin, dst, r.hops + 1
    FROM reach r JOIN usable ON src = r.vertex
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.vertex = dst)
SELECT origin, guid, hops, table_name, column_name, data_type
FROM reach JOIN merged_vertices ON guid = vertex WHERE NOT is_map
