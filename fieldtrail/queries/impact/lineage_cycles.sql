-- The vertices that reach themselves, grouped by mutual reach.
-- uses: distances, sound_edges
SELECT guid, loop_id, loop_size,
       count(DISTINCT IF(is_map, map_path, NULL)) OVER (PARTITION BY loop_id) AS loop_maps,
       map_name, column_name
FROM (
    SELECT there.origin AS guid, min(there.vertex) AS loop_id, count(*) AS loop_size
    FROM distances there
    JOIN distances back ON back.origin = there.vertex AND back.vertex = there.origin
    GROUP BY 1)
JOIN stored_vertices USING (guid)
WHERE loop_size > 1 OR guid IN (SELECT src FROM sound_edges WHERE src = dst)
