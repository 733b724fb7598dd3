-- The column flows from formulas to their ports.
-- uses: column_lineage
SELECT message_id, map_id,
       src_id, src_layer, src_column, src_field_id, src_type, src_precision, src_scale,
       dst_id, dst_layer, dst_column, dst_field_id, dst_type, dst_precision, dst_scale
FROM column_lineage WHERE rule = 'inside_expression'
