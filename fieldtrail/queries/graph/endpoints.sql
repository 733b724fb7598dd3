-- The distinct source and target ends of each map's lineage.
-- uses: vertex_candidates
SELECT DISTINCT map_id, object_type, layer_name, table_name, column_name,
       data_type, data_precision, data_scale, port_guid, data_guid
FROM vertex_candidates
