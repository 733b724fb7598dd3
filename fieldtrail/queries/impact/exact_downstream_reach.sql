-- The true number of vertices that each stored vertex reaches.
-- uses: distances
SELECT guid, is_map, count(*) AS reach
FROM stored_vertices JOIN distances ON origin = guid GROUP BY ALL
