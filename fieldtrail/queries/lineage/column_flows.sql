-- The flows of all five rules, once with expressions known by name and once by class.
-- uses: steps, linked_pairs, physical_fields, ports, manual_mappings
WITH marked AS (
    SELECT *, 'name' AS known_by, layer IS NOT DISTINCT FROM 'Expression' AS is_expression
    FROM steps
    UNION ALL
    SELECT *, 'class', class IS NOT DISTINCT FROM '11' FROM steps),
fields AS (
    SELECT message_id, transformation_id AS id,
           {name: native_name, id: field_id, type: native_type,
            precision: data_precision, scale: data_scale} AS field
    FROM physical_fields WHERE native_name IS NOT NULL),
formulas AS (
    SELECT message_id, transformation_id AS id, expression,
           {name: port_name, id: port_id,
            type: CASE WHEN platform_type LIKE '%string%' THEN 'nvarchar'
                       WHEN platform_type LIKE '%integer%' THEN 'integer' ELSE platform_type END,
            precision: data_precision, scale: data_scale} AS field
    FROM ports WHERE port_name IS NOT NULL AND expression IS NOT NULL),
offered AS (
    SELECT p.message_id, src_id, dst_id, field
    FROM linked_pairs p JOIN fields f ON f.message_id = p.message_id AND f.id = src_id),
wanted AS (
    SELECT p.message_id, src_id, dst_id, field
    FROM linked_pairs p JOIN fields f ON f.message_id = p.message_id AND f.id = dst_id),
candidates AS (
    SELECT 'name_match' AS rule, message_id, src_id, dst_id, o.field AS a, w.field AS b
    FROM offered o JOIN wanted w USING (message_id, src_id, dst_id)
    WHERE o.field.name = w.field.name
    UNION ALL
    SELECT 'into_expression', message_id, src_id, dst_id, field, field FROM offered
    UNION ALL
    SELECT 'out_of_expression', message_id, src_id, dst_id, field, field FROM wanted
    UNION ALL
    SELECT 'inside_expression', message_id, id, id, struct_update(field, name := expression), field
    FROM formulas
    UNION ALL
    SELECT DISTINCT 'manual', w.message_id, src_id, dst_id,
           struct_update(field, name := from_field), field
    FROM wanted w JOIN manual_mappings m
      ON m.message_id = w.message_id AND m.transformation_id = dst_id AND m.field_id = field.id
    WHERE from_field IS NOT NULL)
SELECT s.known_by, rule, c.message_id, s.map_id,
       src_id, s.layer AS src_layer, a.name AS src_column, a.id AS src_field_id,
       a.type AS src_type, a.precision AS src_precision, a.scale AS src_scale,
       dst_id, d.layer AS dst_layer, b.name AS dst_column, b.id AS dst_field_id,
       b.type AS dst_type, b.precision AS dst_precision, b.scale AS dst_scale,
       s.update_time, s.project_name, s.map_name, s.map_path, s.received_at,
       IF(s.is_expression, 'Expression', 'Source') AS src_role,
       IF(d.is_expression, 'Expression', 'Target') AS dst_role,
       IF(s.is_expression, NULL, s.table_name) AS src_table,
       IF(d.is_expression, NULL, d.table_name) AS dst_table,
       s.place || src_role || chr(31) || a.name AS src_port_key,
       d.place || dst_role || chr(31) || b.name AS dst_port_key,
       IF(s.is_expression, '-1', s.address || a.name) AS src_data_key,
       IF(d.is_expression, '-1', d.address || b.name) AS dst_data_key,
       md5(src_port_key) AS src_port_guid, md5(src_data_key) AS src_data_guid,
       md5(dst_port_key) AS dst_port_guid, md5(dst_data_key) AS dst_data_guid
FROM candidates c
JOIN marked s ON s.message_id = c.message_id AND s.id = src_id
JOIN marked d ON d.message_id = c.message_id AND d.id = dst_id AND d.known_by = s.known_by
WHERE rule = 'name_match' OR IF(rule = 'into_expression', d.is_expression, s.is_expression)
