-- Every lineage end as a port vertex and, if it is physical, as a physical vertex.
-- uses: column_flows
WITH flows AS (
    SELECT *, list_position(['name_match', 'into_expression', 'out_of_expression',
                             'inside_expression', 'manual'], rule) AS rule_number
    FROM column_flows WHERE known_by = 'name'),
ends AS (
    SELECT update_time, map_id, message_id, rule_number, project_name, map_name, 0 AS side,
           src_role AS object_type, src_layer AS layer_name, src_table AS table_name,
           src_column AS column_name, src_type AS data_type, src_precision AS data_precision,
           src_scale AS data_scale, src_port_guid AS port_guid, src_data_guid AS data_guid
    FROM flows
    UNION ALL
    SELECT update_time, map_id, message_id, rule_number, project_name, map_name, 1,
           dst_role, dst_layer, dst_table, dst_column, dst_type, dst_precision, dst_scale,
           dst_port_guid, dst_data_guid
    FROM flows)
SELECT *, port_guid AS guid, true AS is_map, object_type <> 'Expression' AS is_visible FROM ends
UNION ALL
SELECT *, data_guid, false, true FROM ends WHERE object_type <> 'Expression'
