-- The least number of sound edges from each stored vertex to every vertex that it reaches.
-- uses: sound_edges
WITH RECURSIVE reach(origin, vertex, hops) USING KEY (origin, vertex) AS (
    SELECT guid, guid, 0 FROM stored_vertices
    UNION ALL
    SELECT DISTINCT r.origin, dst, r.hops + 1
    FROM reach r JOIN sound_edges ON src = r.vertex
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.vertex = dst)
SELECT * FROM reach
