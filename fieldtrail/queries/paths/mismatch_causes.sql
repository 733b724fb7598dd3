-- The edges whose ends differ in type before or after the merge, and the alerts that use each.
-- uses: sound_edges, merged_vertices, merged_edges
WITH RECURSIVE links AS MATERIALIZED (
    SELECT src, dst, IF(s.is_map, s.map_name, d.map_name) AS map_name,
           s.column_name AS src_column, s.data_type AS src_type,
           d.column_name AS dst_column, d.data_type AS dst_type, s.map_name AS start_map,
           s.data_type IS DISTINCT FROM d.data_type AS is_cause
    FROM merged_edges
    JOIN merged_vertices s ON s.guid = src JOIN merged_vertices d ON d.guid = dst),
earlier AS (
    SELECT src, dst, true AS was_cause
    FROM sound_edges JOIN stored_vertices s ON s.guid = src JOIN stored_vertices d ON d.guid = dst
    WHERE s.data_type IS DISTINCT FROM d.data_type),
walks AS (
    SELECT start_map, dst AS end_guid, [src, dst] AS guids, is_cause AS is_mixed
    FROM links WHERE src <> dst
    UNION ALL
    SELECT walks.start_map, dst, guids || [dst], is_mixed OR is_cause
    FROM walks JOIN links ON src = end_guid
    WHERE len(guids) <= 15 AND NOT list_contains(guids, dst)),
longest AS (
    SELECT guids FROM walks
    WHERE is_mixed AND end_guid IN (SELECT src FROM links GROUP BY src HAVING count(*) = 1)
    QUALIFY row_number() OVER (
        PARTITION BY start_map ORDER BY len(guids) DESC, array_to_string(guids, '>')) = 1),
used AS (
    SELECT src, dst, count(*) AS uses
    FROM (SELECT unnest(guids[:-2]) AS src, unnest(guids[2:]) AS dst FROM longest) GROUP BY ALL)
SELECT src, dst, IF(is_cause, IF(was_cause, 'standing', 'opened'), 'closed') AS status, map_name,
       src_column, src_type, dst_column, dst_type, IF(is_cause, coalesce(uses, 0), 0) AS alerts
FROM links LEFT JOIN earlier USING (src, dst) LEFT JOIN used USING (src, dst)
WHERE is_cause OR was_cause
