-- The distinct stored and incoming edges.
-- uses: edges
SELECT src, dst FROM stored_edges UNION SELECT src, dst FROM edges
