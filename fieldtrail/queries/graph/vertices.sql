-- Each vertex with the properties of its first end.
-- uses: vertex_candidates
SELECT guid, is_map, is_visible, object_type, project_name, map_name, layer_name, table_name,
       column_name, data_type, data_precision, data_scale
FROM vertex_candidates
QUALIFY row_number() OVER (
    PARTITION BY guid
    ORDER BY update_time, map_id, message_id, side, rule_number, layer_name NULLS FIRST,
             data_type NULLS FIRST, data_precision NULLS FIRST, data_scale NULLS FIRST,
             table_name NULLS FIRST) = 1
