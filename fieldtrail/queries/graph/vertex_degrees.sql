-- The sound edges into and out of each stored vertex.
-- uses: sound_edges
SELECT *, IF(in_degree = 0, IF(out_degree = 0, 'isolated', 'origin'),
                            IF(out_degree = 0, 'terminal', 'passing')) AS flow_role
FROM (
    SELECT guid, is_map, column_name,
           (SELECT count(*) FROM sound_edges WHERE dst = guid) AS in_degree,
           (SELECT count(*) FROM sound_edges WHERE src = guid) AS out_degree
    FROM stored_vertices)
