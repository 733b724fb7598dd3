-- The columns within 15 hops of each retyped physical column.
-- uses: refresh_vertex_types, merged_distances
SELECT origin AS changed_guid, d.guid, hops, old_type, new_type, table_name, d.column_name,
       data_type, data_type IS NOT DISTINCT FROM new_type AS agrees
FROM refresh_vertex_types c JOIN merged_distances d ON origin = c.guid
WHERE old_type IS DISTINCT FROM new_type AND hops BETWEEN 1 AND 15
