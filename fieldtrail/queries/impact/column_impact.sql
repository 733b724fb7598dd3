-- What lies within 15 hops downstream of each physical vertex.
-- uses: distances
SELECT v.guid, v.table_name, v.column_name,
       count(*) FILTER (NOT r.is_map) AS downstream_columns,
       count(DISTINCT (r.server_name, r.database_name, r.schema_name, r.table_name))
           FILTER (NOT r.is_map) AS downstream_tables,
       count(DISTINCT r.map_path) FILTER (r.is_map) AS downstream_maps,
       max(hops) AS max_hops
FROM stored_vertices v
JOIN distances ON origin = v.guid AND hops <= 15
LEFT JOIN stored_vertices r ON r.guid = nullif(vertex, origin)
WHERE NOT v.is_map
GROUP BY ALL
