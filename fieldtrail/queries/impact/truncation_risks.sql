-- The flows that keep their type but lose length or decimals.
-- uses: physical_column_flows
SELECT src_guid, src_table, src_column, s.data_precision AS src_precision,
       s.data_scale AS src_scale, dst_guid, dst_table, dst_column,
       d.data_precision AS dst_precision, d.data_scale AS dst_scale, s.data_type,
       (dst_precision - coalesce(dst_scale, 0) < src_precision - coalesce(src_scale, 0)) IS TRUE
           AS loses_length,
       (dst_scale < src_scale) IS TRUE AS loses_decimals
FROM physical_column_flows
JOIN stored_vertices s ON s.guid = src_guid
JOIN stored_vertices d ON d.guid = dst_guid
WHERE src_type = dst_type AND (loses_length OR loses_decimals)
