-- The maps that read and write each physical column.
-- uses: sound_edges
SELECT *, writers > 1 AS is_contested, writers >= 1 AND readers = 0 AS is_unread
FROM (
    SELECT guid, table_name, column_name,
           (SELECT count(DISTINCT p.map_path)
            FROM sound_edges JOIN stored_vertices p ON p.guid = dst
            WHERE p.is_map AND src = v.guid) AS readers,
           (SELECT count(DISTINCT p.map_path)
            FROM sound_edges JOIN stored_vertices p ON p.guid = src
            WHERE p.is_map AND dst = v.guid) AS writers
    FROM stored_vertices v WHERE NOT is_map)
