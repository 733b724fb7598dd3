-- The target fields that nothing really feeds, with a name that differs only in case.
-- uses: target_fields, current_flows, current_mentions
WITH fed AS (
    SELECT map_id, dst_id AS id, dst_field_id AS field_id FROM current_flows f
    WHERE rule IN ('name_match', 'manual') OR (rule = 'out_of_expression' AND EXISTS (
        SELECT 1 FROM current_flows e
        WHERE e.map_id = f.map_id AND e.dst_id = f.src_id AND e.dst_column = f.src_column
          AND e.rule IN ('into_expression', 'inside_expression')))),
folded AS (
    SELECT map_id, id, field_id, column_name, translate(
        column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM current_mentions)
SELECT t.map_id, t.id AS transformation_id, t.field_id, table_name, t.column_name,
       min(other.column_name) AS near_name
FROM target_fields t ANTI JOIN fed USING (map_id, id, field_id)
JOIN folded own USING (map_id, id, field_id)
LEFT JOIN folded other ON other.map_id = t.map_id AND other.lowered = own.lowered
                      AND other.id <> t.id AND other.column_name <> t.column_name
GROUP BY ALL
