-- The current column flows when class 11 marks an expression.
-- uses: column_flows, current_documents
SELECT map_id, rule,
       src_id, src_layer, src_column, src_field_id, src_type, src_port_guid, src_data_guid,
       dst_id, dst_layer, dst_column, dst_field_id, dst_type, dst_port_guid, dst_data_guid,
       (src_role = 'Expression' AND src_layer IS DISTINCT FROM 'Expression')
       OR (dst_role = 'Expression' AND dst_layer IS DISTINCT FROM 'Expression') AS is_recovered
FROM column_flows SEMI JOIN current_documents USING (message_id) WHERE known_by = 'class'
