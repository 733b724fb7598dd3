-- Every column flow with the GUIDs of its ends.
-- uses: column_flows
SELECT rule, message_id, map_id,
       src_id, src_layer, src_column, src_field_id, src_type, src_precision, src_scale,
       dst_id, dst_layer, dst_column, dst_field_id, dst_type, dst_precision, dst_scale,
       update_time, project_name, map_name,
       src_table, src_port_guid, src_data_guid, dst_table, dst_port_guid, dst_data_guid
FROM column_flows WHERE known_by = 'name'
