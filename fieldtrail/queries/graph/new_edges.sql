-- The documents' edges that are not stored.
-- uses: edges
SELECT * FROM edges ANTI JOIN stored_edges USING (src, dst)
