-- The documents' vertices that are not stored.
-- uses: vertices
SELECT * FROM vertices ANTI JOIN stored_vertices USING (guid)
