-- The checked paths with the attributes of their visible steps.
-- uses: simple_paths
SELECT path, map_name, len(shown)::INT AS visible_count,
       coalesce(array_to_string([s.guid FOR s IN shown], '>'), '') AS visible_path,
       coalesce(array_to_string([s.map FOR s IN shown], '>'), '') AS maps,
       coalesce(array_to_string([s.layer FOR s IN shown], '>'), '') AS layers,
       coalesce(array_to_string([s.name FOR s IN shown], '>'), '') AS column_names,
       coalesce(array_to_string([s.type FOR s IN shown], '>'), '') AS data_types
FROM (SELECT *, [s FOR s IN steps IF s.is_visible] AS shown FROM simple_paths WHERE is_checked)
