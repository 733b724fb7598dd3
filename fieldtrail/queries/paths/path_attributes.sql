-- The checked paths with the attributes of all their steps.
-- uses: simple_paths
SELECT path, map_name, hops,
       array_to_string([s.map FOR s IN steps], '>') AS maps,
       array_to_string([s.layer FOR s IN steps], '>') AS layers,
       array_to_string([s.name FOR s IN steps], '>') AS column_names,
       array_to_string([s.type FOR s IN steps], '>') AS data_types
FROM simple_paths WHERE is_checked
