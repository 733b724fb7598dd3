-- The checked paths that hold more than one data type.
-- uses: simple_paths
SELECT path, map_name, hops,
       len(list_distinct([s.is_typed || s.type FOR s IN steps]))::INT AS type_count,
       array_to_string([s.type FOR s IN steps], '>') AS data_types
FROM simple_paths WHERE is_checked AND type_count > 1
