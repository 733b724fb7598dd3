-- The named physical fields of each transformation at which a resolved link starts.
-- uses: column_mentions, linked_pairs
SELECT message_id, map_id, id AS transformation_id, layer AS layer_name, table_name, field_id,
       column_name, data_type, data_precision, data_scale, guid
FROM column_mentions m SEMI JOIN linked_pairs p ON p.message_id = m.message_id AND p.src_id = m.id
