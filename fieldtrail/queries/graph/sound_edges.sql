-- The distinct stored edges whose ends are both stored vertices.
SELECT DISTINCT src, dst FROM stored_edges
WHERE src IN (SELECT guid FROM stored_vertices) AND dst IN (SELECT guid FROM stored_vertices)
