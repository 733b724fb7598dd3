-- The flows that differ between each version and the one before it.
-- uses: mapping_version_history, column_lineage
WITH comparisons AS (
    SELECT new.map_id, new.update_time, old.update_time AS previous_time, new.updated_by,
           new.message_id AS newer, unnest([new.message_id, old.message_id]) AS message_id
    FROM mapping_version_history new
    JOIN mapping_version_history old ON old.map_id = new.map_id AND old.valid_to = new.update_time),
flows AS (
    SELECT message_id, rule, src_layer, src_column, dst_layer, dst_column,
           list_sort(list(DISTINCT to_json([src_type, src_precision::VARCHAR, src_scale::VARCHAR,
               dst_type, dst_precision::VARCHAR, dst_scale::VARCHAR])::VARCHAR)) AS types
    FROM column_lineage GROUP BY ALL)
SELECT map_id, update_time, rule, src_layer, src_column, dst_layer, dst_column,
       IF(count(*) = 2, 'retyped', IF(bool_or(message_id = newer), 'added', 'removed'))
           AS change_kind,
       previous_time, updated_by
FROM comparisons JOIN flows USING (message_id)
GROUP BY ALL HAVING count(*) = count(DISTINCT types)
